-- The two market features at the latest series point of all history before the run date.
WITH r AS (
  SELECT date, buyer, channel_code, buying_center_code, full_component_code, avg(purchased_price_detail) AS price
  FROM (SELECT *, CASE purchase_flag WHEN 'T' THEN 'T' WHEN 'C' THEN 'O' END AS buyer,
               CASE WHEN channel = 'Auction' THEN 'U' ELSE 'P' END AS channel_code FROM {{history}} h) x
  WHERE buyer IS NOT NULL AND buying_center_code IS NOT NULL AND full_component_code IS NOT NULL
  GROUP BY date, week_num, year, buyer, channel_code, buying_center_code, full_component_code),
bc AS (SELECT date, buying_center_code, full_component_code, avg(price) AS ap FROM r WHERE channel_code = 'U' GROUP BY ALL),
bcs AS (SELECT *, avg(pd) OVER (PARTITION BY buying_center_code, full_component_code ORDER BY date
                                 ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS v
        FROM (SELECT *, ap - lag(ap) OVER (PARTITION BY buying_center_code, full_component_code ORDER BY date) AS pd FROM bc) y),
tp AS (SELECT date, full_component_code, avg(price) AS ap FROM r WHERE buyer = 'T' AND channel_code = 'P' GROUP BY ALL),
tps AS (SELECT *, avg(pd) OVER (PARTITION BY full_component_code ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS v
        FROM (SELECT *, ap - lag(ap) OVER (PARTITION BY full_component_code ORDER BY date) AS pd FROM tp) y)
SELECT 'A_U_B_C_PD_MA2' AS feature, buying_center_code, full_component_code, v AS value FROM bcs
QUALIFY row_number() OVER (PARTITION BY buying_center_code, full_component_code ORDER BY date DESC) = 1
UNION ALL
SELECT 'T_P_A_C_PD_MA20', NULL, full_component_code, v FROM tps
QUALIFY row_number() OVER (PARTITION BY full_component_code ORDER BY date DESC) = 1
