WITH u AS (SELECT full_component_code, purchased_price_detail AS a, a_a_g_c_ap_ma2 AS p,
                  avg(purchased_price_detail) OVER (PARTITION BY full_component_code) AS mean_a
           FROM {{assembled}} x
           WHERE purchased_price_detail IS NOT NULL AND a_a_g_c_ap_ma2 IS NOT NULL AND full_component_code IS NOT NULL)
SELECT full_component_code, count(*) AS n,
       CASE WHEN sum((a - mean_a) ^ 2) <> 0 THEN 1 - sum((a - p) ^ 2) / sum((a - mean_a) ^ 2) END AS r2,
       avg(CASE WHEN a <> 0 THEN abs(a - p) / abs(a) END) AS mape, avg(abs(a - p)) AS mae
FROM u GROUP BY full_component_code
