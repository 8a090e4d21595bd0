WITH d AS (SELECT DISTINCT garden_code, garden_id, standardized_garden FROM garden_aliases)
SELECT * FROM d WHERE garden_code IN (SELECT garden_code FROM d GROUP BY garden_code HAVING count(*) = 1)
