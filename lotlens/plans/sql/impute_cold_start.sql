SELECT catalog_item_id, target_price FROM {{cold_start}} c
