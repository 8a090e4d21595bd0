SELECT catalog_item_id, purchase_flag, split_flag, competitor_id, quantity, price, invoice_wt FROM {{segmented}} s
