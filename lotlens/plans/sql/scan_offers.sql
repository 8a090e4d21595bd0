SELECT *, sale_date AS date FROM offers WHERE buying_type_id = 1
