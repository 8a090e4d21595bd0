SELECT catalog_item_id, purchase_flag, competitor_id, feature, clipped, bin FROM {{binned}} b
