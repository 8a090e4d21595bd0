SELECT catalog_item_id, purchase_flag, competitor_id, feature, value, clipped, p1, p99 FROM {{winsorized}} w
