SELECT catalog_item_id, p, rank FROM {{ranked}} r
