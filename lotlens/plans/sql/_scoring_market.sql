-- The two market features of each valid offer at the run date.
WITH mk AS {{market_at_cutoff}}
SELECT o.catalog_item_id, b.value AS a_u_b_c_pd_ma2, t.value AS t_p_a_c_pd_ma20
FROM {{valid_offers}} o
LEFT JOIN mk b ON b.feature = 'A_U_B_C_PD_MA2' AND b.buying_center_code = o.buying_center
              AND b.full_component_code = o.material_code
LEFT JOIN mk t ON t.feature = 'T_P_A_C_PD_MA20' AND t.full_component_code = o.material_code
