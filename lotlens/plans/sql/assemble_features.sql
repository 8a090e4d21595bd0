SELECT catalog_item_id, purchase_flag, competitor_id, date, a_u_b_c_pd_ma2, t_p_a_c_pd_ma20, a_a_g_c_ap_ma2, o_u_g_c_pd_ma2, a_a_g_c_pd_ma5, a_a_g_c_pd_ma10, t_p_g_c_pd_ma5, t_u_g_c_pd_ma5, t_a_g_c_ap_ma1, a_a_g_e_ap_ma3, o_u_g_e_ap_ma3, t_u_g_e_ap_ma1, t_a_g_e_ap_ma3, a_a_g_e_ap_ma1, a_a_c_r_ap_ma3, t_a_c_r_ap_ma1, t_p_c_r_ap_ma3, t_p_c_r_ap_ma5, t_a_c_r_ap_ma3 FROM {{assembled}} a
