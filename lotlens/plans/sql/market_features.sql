SELECT catalog_item_id, purchase_flag, competitor_id, date, a_u_b_c_pd_ma2, t_p_a_c_pd_ma20
FROM {{market_features}} f
