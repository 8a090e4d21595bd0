WITH u AS (SELECT purchased_price_detail AS a, a_a_g_c_ap_ma2 AS p FROM {{assembled}} x
           WHERE purchased_price_detail IS NOT NULL AND a_a_g_c_ap_ma2 IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) > 0 AND sum((a - (SELECT avg(a) FROM u)) ^ 2) <> 0
            THEN 1 - sum((a - p) ^ 2) / sum((a - (SELECT avg(a) FROM u)) ^ 2) END AS r2,
       avg(CASE WHEN a <> 0 THEN abs(a - p) / abs(a) END) AS mape, avg(abs(a - p)) AS mae
FROM u
