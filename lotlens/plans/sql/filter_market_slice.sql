SELECT catalog_item_id, purchase_flag, competitor_id, channel FROM {{master}} m
WHERE purchase_flag = 'T' AND channel = 'Auction'
