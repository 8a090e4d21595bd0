SELECT full_component_code, date AS last_date, ap, count(*) OVER (PARTITION BY full_component_code) AS points
FROM {{component_series}} s WHERE full_component_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY full_component_code ORDER BY date DESC) = 1
