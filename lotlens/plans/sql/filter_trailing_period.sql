WITH m AS {{master}}
SELECT catalog_item_id, purchase_flag, competitor_id, date FROM m
WHERE date >= (SELECT max(date) FROM m) - INTERVAL 365 DAY AND date <= (SELECT max(date) FROM m)
