-- Every dated master row (numbered) with the two market features.
WITH m AS {{numbered_master}},
recent AS (SELECT * FROM m WHERE date >= (SELECT max(date) FROM m) - INTERVAL 365 DAY AND date <= (SELECT max(date) FROM m)),
r AS (
  SELECT date, buyer, channel_code, buying_center_code, full_component_code, avg(purchased_price_detail) AS price
  FROM (SELECT *, CASE purchase_flag WHEN 'T' THEN 'T' WHEN 'C' THEN 'O' END AS buyer,
               CASE WHEN channel = 'Auction' THEN 'U' ELSE 'P' END AS channel_code FROM recent) x
  WHERE buyer IS NOT NULL AND buying_center_code IS NOT NULL AND full_component_code IS NOT NULL
  GROUP BY date, week_num, year, buyer, channel_code, buying_center_code, full_component_code),
bc AS (SELECT date, buying_center_code, full_component_code, avg(price) AS ap FROM r
       WHERE channel_code = 'U' GROUP BY ALL),
bcf AS (SELECT date, buying_center_code, full_component_code,
               avg(pd) OVER (PARTITION BY buying_center_code, full_component_code ORDER BY date
                             ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS v
        FROM (SELECT *, ap - lag(ap) OVER (PARTITION BY buying_center_code, full_component_code ORDER BY date) AS pd
              FROM bc) y),
tp AS (SELECT date, full_component_code, avg(price) AS ap FROM r
       WHERE buyer = 'T' AND channel_code = 'P' GROUP BY ALL),
tpf AS (SELECT date, full_component_code,
               avg(pd) OVER (PARTITION BY full_component_code ORDER BY date
                             ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS v
        FROM (SELECT *, ap - lag(ap) OVER (PARTITION BY full_component_code ORDER BY date) AS pd FROM tp) y),
a AS (SELECT m.rid, m.catalog_item_id, m.purchase_flag, m.competitor_id, m.date, m.full_component_code,
             bcf.v AS a_u_b_c_pd_ma2
      FROM (SELECT * FROM m WHERE date IS NOT NULL) m
      ASOF LEFT JOIN bcf ON bcf.buying_center_code = m.buying_center_code
                        AND bcf.full_component_code = m.full_component_code AND m.date > bcf.date)
SELECT a.rid, a.catalog_item_id, a.purchase_flag, a.competitor_id, a.date, a.a_u_b_c_pd_ma2, tpf.v AS t_p_a_c_pd_ma20
FROM a ASOF LEFT JOIN tpf ON tpf.full_component_code = a.full_component_code AND a.date > tpf.date
