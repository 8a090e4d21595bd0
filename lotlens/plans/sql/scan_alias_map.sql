SELECT DISTINCT garden_id, garden_code, standardized_garden FROM garden_aliases
