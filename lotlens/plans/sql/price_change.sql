SELECT date, full_component_code, ap,
       ap - lag(ap) OVER (PARTITION BY full_component_code ORDER BY date) AS pd
FROM {{component_series}} s
