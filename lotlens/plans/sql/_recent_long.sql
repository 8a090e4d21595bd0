-- The nine imputed features of rows in the 90 days up to the split date, one row per row and feature.
SELECT rid, catalog_item_id, purchase_flag, competitor_id, purchased_price_detail, upper(feature_col) AS feature, value
FROM (SELECT * FROM {{assembled}} a
      WHERE date >= TIMESTAMP '2024-01-01' - INTERVAL 90 DAY AND date <= TIMESTAMP '2024-01-01') h
UNPIVOT INCLUDE NULLS (value FOR feature_col IN (a_a_g_c_ap_ma2, o_u_g_c_pd_ma2, a_a_g_c_pd_ma5, a_a_g_c_pd_ma10, t_p_g_c_pd_ma5, t_u_g_c_pd_ma5, t_a_g_c_ap_ma1, a_u_b_c_pd_ma2, t_p_a_c_pd_ma20))
