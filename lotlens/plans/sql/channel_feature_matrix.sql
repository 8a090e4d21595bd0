WITH a AS {{assembled}}, m AS {{master}}, c AS {{ceilings}},
batch AS (SELECT * FROM a WHERE date >= TIMESTAMP '2024-01-01'),
bl AS (SELECT purchased_price_detail, upper(feature_col) AS feature, value
       FROM batch UNPIVOT INCLUDE NULLS (value FOR feature_col IN (a_a_g_c_ap_ma2, o_u_g_c_pd_ma2, a_a_g_c_pd_ma5,
         a_a_g_c_pd_ma10, t_p_g_c_pd_ma5, t_u_g_c_pd_ma5, t_a_g_c_ap_ma1, a_u_b_c_pd_ma2, t_p_a_c_pd_ma20))),
t AS (SELECT feature, min(purchased_price_detail) AS target FROM bl WHERE value IS NULL GROUP BY feature),
p AS {{bin_profile}},
fill AS (SELECT p.feature, arg_min(p.bin_value, (abs(p.bin_price - t.target), p.bin)) AS fill
         FROM p JOIN t USING (feature) WHERE p.bin_price IS NOT NULL AND t.target IS NOT NULL GROUP BY p.feature),
fw AS (SELECT max(CASE WHEN feature = 'A_A_G_C_AP_MA2' THEN fill END) AS f_a_a_g_c_ap_ma2,
              max(CASE WHEN feature = 'O_U_G_C_PD_MA2' THEN fill END) AS f_o_u_g_c_pd_ma2,
              max(CASE WHEN feature = 'A_A_G_C_PD_MA5' THEN fill END) AS f_a_a_g_c_pd_ma5,
              max(CASE WHEN feature = 'A_A_G_C_PD_MA10' THEN fill END) AS f_a_a_g_c_pd_ma10,
              max(CASE WHEN feature = 'T_U_G_C_PD_MA5' THEN fill END) AS f_t_u_g_c_pd_ma5,
              max(CASE WHEN feature = 'T_A_G_C_AP_MA1' THEN fill END) AS f_t_a_g_c_ap_ma1,
              max(CASE WHEN feature = 'A_U_B_C_PD_MA2' THEN fill END) AS f_a_u_b_c_pd_ma2 FROM fill),
x AS (SELECT b.*, coalesce(b.purchased_price_detail <= c.ceiling, false) AS tf,
             (SELECT min(code) FROM grade_codes g WHERE g.key = b.full_component_code || '_' || b.grade_code) AS code
      FROM batch b LEFT JOIN c USING (full_component_code)
      WHERE b.channel = 'Auction'
        AND b.full_component_code IN (SELECT full_component_code FROM m WHERE purchase_flag = 'T')),
y AS (SELECT *, CASE WHEN date <= TIMESTAMP '2024-03-01' AND tf THEN 'train'
                     WHEN date > TIMESTAMP '2024-03-01' AND tf THEN 'test' END AS split FROM x)
SELECT catalog_item_id, purchase_flag, competitor_id, split,
       [coalesce(invoice_wt, 0.0),
        coalesce(a_u_b_c_pd_ma2, f_a_u_b_c_pd_ma2, 0.0), coalesce(a_a_g_e_ap_ma3, 0.0),
        coalesce(a_a_g_c_ap_ma2, f_a_a_g_c_ap_ma2, 0.0), coalesce(t_u_g_c_pd_ma5, f_t_u_g_c_pd_ma5, 0.0),
        coalesce(t_a_g_c_ap_ma1, f_t_a_g_c_ap_ma1, 0.0), coalesce(o_u_g_c_pd_ma2, f_o_u_g_c_pd_ma2, 0.0),
        coalesce(a_a_g_c_pd_ma5, f_a_a_g_c_pd_ma5, 0.0), coalesce(a_a_g_c_pd_ma10, f_a_a_g_c_pd_ma10, 0.0),
        coalesce(t_u_g_e_ap_ma1, 0.0), coalesce(t_a_g_e_ap_ma3, 0.0), coalesce(o_u_g_e_ap_ma3, 0.0),
        coalesce(a_a_c_r_ap_ma3, 0.0), coalesce(t_a_c_r_ap_ma1, 0.0), coalesce(t_a_c_r_ap_ma3, 0.0),
        CAST(CASE WHEN quality_variance = '+' THEN 1 WHEN quality_variance = '=' THEN 0 ELSE -1 END AS DOUBLE),
        coalesce(code, 0.0)] AS features,
       purchased_price_detail AS label
FROM y CROSS JOIN fw WHERE split IS NOT NULL
