-- The 17 entity features the models read: name, family, slice, measure, window.
SELECT * FROM (VALUES
  ('a_a_g_c_ap_ma2', 'GC', 'A_A', 'AP', 2), ('o_u_g_c_pd_ma2', 'GC', 'O_U', 'PD', 2),
  ('a_a_g_c_pd_ma5', 'GC', 'A_A', 'PD', 5), ('a_a_g_c_pd_ma10', 'GC', 'A_A', 'PD', 10),
  ('t_p_g_c_pd_ma5', 'GC', 'T_P', 'PD', 5), ('t_u_g_c_pd_ma5', 'GC', 'T_U', 'PD', 5),
  ('t_a_g_c_ap_ma1', 'GC', 'T_A', 'AP', 1),
  ('a_a_g_e_ap_ma3', 'GE', 'A_A', 'AP', 3), ('o_u_g_e_ap_ma3', 'GE', 'O_U', 'AP', 3),
  ('t_u_g_e_ap_ma1', 'GE', 'T_U', 'AP', 1), ('t_a_g_e_ap_ma3', 'GE', 'T_A', 'AP', 3),
  ('a_a_g_e_ap_ma1', 'GE', 'A_A', 'AP', 1),
  ('a_a_c_r_ap_ma3', 'CR', 'A_A', 'AP', 3), ('t_a_c_r_ap_ma1', 'CR', 'T_A', 'AP', 1),
  ('t_p_c_r_ap_ma3', 'CR', 'T_P', 'AP', 3), ('t_p_c_r_ap_ma5', 'CR', 'T_P', 'AP', 5),
  ('t_a_c_r_ap_ma3', 'CR', 'T_A', 'AP', 3)
) AS t(name, family, slice, measure, n)
