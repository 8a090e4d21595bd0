WITH p AS (SELECT date, full_component_code, ap,
                  ap - lag(ap) OVER (PARTITION BY full_component_code ORDER BY date) AS pd
           FROM {{component_series}} s)
SELECT date, full_component_code, round_even(pd, 0) + 0.0 AS pd0, round_even(ap, 2) + 0.0 AS ap2
FROM p WHERE pd IS NOT NULL
