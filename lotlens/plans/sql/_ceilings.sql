WITH m AS {{master}},
s AS (SELECT min(date) AS first_date FROM m WHERE date >= TIMESTAMP '2024-01-01')
SELECT full_component_code, max(purchased_price_detail) + 5.0 AS ceiling
FROM m, s
WHERE purchase_flag = 'T' AND date >= first_date - INTERVAL 366 DAY AND date < first_date
  AND purchased_price_detail IS NOT NULL AND full_component_code IS NOT NULL
GROUP BY full_component_code
