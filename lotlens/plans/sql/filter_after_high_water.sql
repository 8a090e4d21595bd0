WITH m AS {{master}}
SELECT catalog_item_id, purchase_flag, competitor_id, date FROM m
WHERE date IS NOT NULL
  AND (date > (SELECT max(date) FROM m WHERE date < TIMESTAMP '2024-01-01')
       OR (SELECT max(date) FROM m WHERE date < TIMESTAMP '2024-01-01') IS NULL)
