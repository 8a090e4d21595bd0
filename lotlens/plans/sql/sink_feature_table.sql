SELECT DISTINCT catalog_item_id, purchase_flag, competitor_id, date, CAST(date_trunc('month', date) AS DATE) AS month
FROM {{assembled}} a
