SELECT catalog_item_id, purchase_flag, competitor_id, date
     , max(CASE WHEN name = 'a_a_g_c_ap_ma2' THEN value END) AS a_a_g_c_ap_ma2
     , max(CASE WHEN name = 'o_u_g_c_pd_ma2' THEN value END) AS o_u_g_c_pd_ma2
     , max(CASE WHEN name = 'a_a_g_c_pd_ma5' THEN value END) AS a_a_g_c_pd_ma5
     , max(CASE WHEN name = 'a_a_g_c_pd_ma10' THEN value END) AS a_a_g_c_pd_ma10
     , max(CASE WHEN name = 't_p_g_c_pd_ma5' THEN value END) AS t_p_g_c_pd_ma5
     , max(CASE WHEN name = 't_u_g_c_pd_ma5' THEN value END) AS t_u_g_c_pd_ma5
     , max(CASE WHEN name = 't_a_g_c_ap_ma1' THEN value END) AS t_a_g_c_ap_ma1
FROM {{master_features}} f GROUP BY rid, catalog_item_id, purchase_flag, competitor_id, date
