-- Mean of each imputed feature per component and exact price over the 90 days before the run date.
SELECT full_component_code, purchased_price_detail AS price, upper(feature_col) AS feature, avg(value) AS mean_value
FROM (SELECT * FROM {{assembled}} a
      WHERE date > TIMESTAMP '2024-07-01' - INTERVAL 90 DAY AND date < TIMESTAMP '2024-07-01') r
UNPIVOT INCLUDE NULLS (value FOR feature_col IN (a_a_g_c_ap_ma2, o_u_g_c_pd_ma2, a_a_g_c_pd_ma5, a_a_g_c_pd_ma10, t_p_g_c_pd_ma5, t_u_g_c_pd_ma5, t_a_g_c_ap_ma1, a_u_b_c_pd_ma2, t_p_a_c_pd_ma20))
WHERE full_component_code IS NOT NULL AND purchased_price_detail IS NOT NULL
GROUP BY full_component_code, purchased_price_detail, feature_col
