SELECT catalog_item_id, purchase_flag, competitor_id, date, value AS a_a_g_c_ap_ma2
FROM {{master_features}} f WHERE name = 'a_a_g_c_ap_ma2'
