SELECT catalog_item_id, purchase_flag, competitor_id, date, purchased_price_detail FROM {{master}} m
WHERE date < TIMESTAMP '2024-01-01'
