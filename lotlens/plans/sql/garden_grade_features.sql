SELECT catalog_item_id, purchase_flag, competitor_id, date
     , max(CASE WHEN name = 'a_a_g_e_ap_ma3' THEN value END) AS a_a_g_e_ap_ma3
     , max(CASE WHEN name = 'o_u_g_e_ap_ma3' THEN value END) AS o_u_g_e_ap_ma3
     , max(CASE WHEN name = 't_u_g_e_ap_ma1' THEN value END) AS t_u_g_e_ap_ma1
     , max(CASE WHEN name = 't_a_g_e_ap_ma3' THEN value END) AS t_a_g_e_ap_ma3
     , max(CASE WHEN name = 'a_a_g_e_ap_ma1' THEN value END) AS a_a_g_e_ap_ma1
FROM {{master_features}} f GROUP BY rid, catalog_item_id, purchase_flag, competitor_id, date
