WITH m AS {{master}}
SELECT catalog_item_id, purchase_flag, competitor_id, date, NULL::DOUBLE AS purchases_value, NULL::INTEGER AS year
FROM m WHERE date < TIMESTAMP '2024-01-01'
UNION ALL
SELECT catalog_item_id, purchase_flag, competitor_id, date, purchases_value, year
FROM m WHERE date >= TIMESTAMP '2024-01-01' OR date IS NULL
