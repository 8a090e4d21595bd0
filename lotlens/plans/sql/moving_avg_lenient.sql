WITH p AS (SELECT date, full_component_code, ap,
                  ap - lag(ap) OVER (PARTITION BY full_component_code ORDER BY date) AS pd
           FROM {{component_series}} s)
SELECT date, full_component_code, avg(ap) OVER w AS ma_ap, avg(pd) OVER w AS ma_pd FROM p
WINDOW w AS (PARTITION BY full_component_code ORDER BY date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
