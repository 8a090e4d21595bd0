WITH w AS (SELECT full_component_code, CAST(isoyear(date) AS INTEGER) AS iso_year,
                  CAST(weekofyear(date) AS INTEGER) AS week, avg(ap) AS wk_ap
           FROM {{component_series}} s WHERE full_component_code IS NOT NULL GROUP BY ALL)
SELECT w.*, a.wk_ap AS sw1y, b.wk_ap AS sw2y FROM w
LEFT JOIN w a ON a.full_component_code = w.full_component_code AND a.week = w.week AND a.iso_year = w.iso_year - 1
LEFT JOIN w b ON b.full_component_code = w.full_component_code AND b.week = w.week AND b.iso_year = w.iso_year - 2
