WITH batch AS (
  SELECT catalog_item_id, purchase_flag, competitor_id, purchased_price_detail, upper(feature_col) AS feature, value
  FROM (SELECT * FROM {{assembled}} a WHERE date >= TIMESTAMP '2024-01-01') b
  UNPIVOT INCLUDE NULLS (value FOR feature_col IN (a_a_g_c_ap_ma2, o_u_g_c_pd_ma2, a_a_g_c_pd_ma5, a_a_g_c_pd_ma10, t_p_g_c_pd_ma5, t_u_g_c_pd_ma5, t_a_g_c_ap_ma1, a_u_b_c_pd_ma2, t_p_a_c_pd_ma20))),
t AS (SELECT feature, min(purchased_price_detail) AS target FROM batch WHERE value IS NULL GROUP BY feature),
p AS {{bin_profile}},
fill AS (SELECT p.feature, arg_min(p.bin_value, (abs(p.bin_price - t.target), p.bin)) AS fill
         FROM p JOIN t USING (feature) WHERE p.bin_price IS NOT NULL AND t.target IS NOT NULL GROUP BY p.feature)
SELECT catalog_item_id, purchase_flag, competitor_id, feature, coalesce(value, fill) AS filled
FROM batch LEFT JOIN fill USING (feature)
