SELECT catalog_item_id, purchase_flag, competitor_id,
       coalesce((SELECT min(cluster) FROM component_clusters c WHERE c.full_component_code = a.full_component_code), 'No Cluster Mapping') AS cluster,
       coalesce((SELECT min(code) FROM grade_codes g WHERE g.key = a.full_component_code || '_' || a.grade_code), 0.0) AS code
     , coalesce(a_u_b_c_pd_ma2, 0.0) AS a_u_b_c_pd_ma2
     , coalesce(t_p_a_c_pd_ma20, 0.0) AS t_p_a_c_pd_ma20
     , coalesce(a_a_g_c_ap_ma2, 0.0) AS a_a_g_c_ap_ma2
     , coalesce(o_u_g_c_pd_ma2, 0.0) AS o_u_g_c_pd_ma2
     , coalesce(a_a_g_c_pd_ma5, 0.0) AS a_a_g_c_pd_ma5
     , coalesce(a_a_g_c_pd_ma10, 0.0) AS a_a_g_c_pd_ma10
     , coalesce(t_p_g_c_pd_ma5, 0.0) AS t_p_g_c_pd_ma5
     , coalesce(t_u_g_c_pd_ma5, 0.0) AS t_u_g_c_pd_ma5
     , coalesce(t_a_g_c_ap_ma1, 0.0) AS t_a_g_c_ap_ma1
     , coalesce(a_a_g_e_ap_ma3, 0.0) AS a_a_g_e_ap_ma3
     , coalesce(o_u_g_e_ap_ma3, 0.0) AS o_u_g_e_ap_ma3
     , coalesce(t_u_g_e_ap_ma1, 0.0) AS t_u_g_e_ap_ma1
     , coalesce(t_a_g_e_ap_ma3, 0.0) AS t_a_g_e_ap_ma3
     , coalesce(a_a_g_e_ap_ma1, 0.0) AS a_a_g_e_ap_ma1
     , coalesce(a_a_c_r_ap_ma3, 0.0) AS a_a_c_r_ap_ma3
     , coalesce(t_a_c_r_ap_ma1, 0.0) AS t_a_c_r_ap_ma1
     , coalesce(t_p_c_r_ap_ma3, 0.0) AS t_p_c_r_ap_ma3
     , coalesce(t_p_c_r_ap_ma5, 0.0) AS t_p_c_r_ap_ma5
     , coalesce(t_a_c_r_ap_ma3, 0.0) AS t_a_c_r_ap_ma3
FROM {{assembled}} a
