-- Every dated master row with its 19 features.
WITH e AS (SELECT rid
     , max(CASE WHEN name = 'a_a_g_c_ap_ma2' THEN value END) AS a_a_g_c_ap_ma2
     , max(CASE WHEN name = 'o_u_g_c_pd_ma2' THEN value END) AS o_u_g_c_pd_ma2
     , max(CASE WHEN name = 'a_a_g_c_pd_ma5' THEN value END) AS a_a_g_c_pd_ma5
     , max(CASE WHEN name = 'a_a_g_c_pd_ma10' THEN value END) AS a_a_g_c_pd_ma10
     , max(CASE WHEN name = 't_p_g_c_pd_ma5' THEN value END) AS t_p_g_c_pd_ma5
     , max(CASE WHEN name = 't_u_g_c_pd_ma5' THEN value END) AS t_u_g_c_pd_ma5
     , max(CASE WHEN name = 't_a_g_c_ap_ma1' THEN value END) AS t_a_g_c_ap_ma1
     , max(CASE WHEN name = 'a_a_g_e_ap_ma3' THEN value END) AS a_a_g_e_ap_ma3
     , max(CASE WHEN name = 'o_u_g_e_ap_ma3' THEN value END) AS o_u_g_e_ap_ma3
     , max(CASE WHEN name = 't_u_g_e_ap_ma1' THEN value END) AS t_u_g_e_ap_ma1
     , max(CASE WHEN name = 't_a_g_e_ap_ma3' THEN value END) AS t_a_g_e_ap_ma3
     , max(CASE WHEN name = 'a_a_g_e_ap_ma1' THEN value END) AS a_a_g_e_ap_ma1
     , max(CASE WHEN name = 'a_a_c_r_ap_ma3' THEN value END) AS a_a_c_r_ap_ma3
     , max(CASE WHEN name = 't_a_c_r_ap_ma1' THEN value END) AS t_a_c_r_ap_ma1
     , max(CASE WHEN name = 't_p_c_r_ap_ma3' THEN value END) AS t_p_c_r_ap_ma3
     , max(CASE WHEN name = 't_p_c_r_ap_ma5' THEN value END) AS t_p_c_r_ap_ma5
     , max(CASE WHEN name = 't_a_c_r_ap_ma3' THEN value END) AS t_a_c_r_ap_ma3
  FROM {{master_features}} f GROUP BY rid)
SELECT m.*, k.a_u_b_c_pd_ma2, k.t_p_a_c_pd_ma20, e.* EXCLUDE (rid)
FROM {{numbered_master}} m JOIN e USING (rid) JOIN {{market_features}} k USING (rid)
