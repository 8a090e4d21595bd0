-- Per family, slice, key and timestamp: mean price, total quantity and total weight.
WITH m AS (
  SELECT *, CAST(CASE WHEN quality_variance = '+' THEN 1 WHEN quality_variance = '=' THEN 0 ELSE -1 END AS VARCHAR) AS rc
  FROM {{master}} x WHERE date IS NOT NULL),
s AS (
  SELECT 'A_A' AS slice, * FROM m
  UNION ALL SELECT 'T_U', * FROM m WHERE purchase_flag = 'T' AND channel = 'Auction'
  UNION ALL SELECT 'T_P', * FROM m WHERE purchase_flag = 'T' AND channel = 'Private'
  UNION ALL SELECT 'T_A', * FROM m WHERE purchase_flag = 'T'
  UNION ALL SELECT 'O_U', * FROM m WHERE purchase_flag = 'C' AND channel = 'Auction'),
f AS (
  SELECT 'GC' AS family, slice, garden_name AS key1, full_component_code AS key2, date,
         purchased_price_detail AS p, purchased_quantity_detail AS q, invoice_wt AS w FROM s
  UNION ALL SELECT 'GE', slice, garden_name, grade_code, date, purchased_price_detail, purchased_quantity_detail, invoice_wt FROM s
  UNION ALL SELECT 'CR', slice, full_component_code, rc, date, purchased_price_detail, purchased_quantity_detail, invoice_wt FROM s)
SELECT family, slice, key1, key2, date, avg(p) AS ap, coalesce(sum(q), 0.0) AS pq, coalesce(sum(w), 0.0) AS iw
FROM f WHERE key1 IS NOT NULL AND key2 IS NOT NULL
GROUP BY family, slice, key1, key2, date
