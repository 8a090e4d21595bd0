-- Mean price-point value of each feature within +/-5 of every distinct (component, target price).
WITH t AS (SELECT DISTINCT material_code, target_price FROM {{cold_start}} c WHERE target_price IS NOT NULL),
p AS {{price_points}},
f AS (SELECT DISTINCT feature FROM (VALUES ('A_A_G_C_AP_MA2'), ('O_U_G_C_PD_MA2'), ('A_A_G_C_PD_MA5'),
        ('A_A_G_C_PD_MA10'), ('T_P_G_C_PD_MA5'), ('T_U_G_C_PD_MA5'), ('T_A_G_C_AP_MA1'), ('A_U_B_C_PD_MA2'),
        ('T_P_A_C_PD_MA20')) v(feature))
SELECT t.material_code, t.target_price, f.feature,
       (SELECT avg(p.mean_value) FROM p WHERE p.full_component_code = t.material_code AND p.feature = f.feature
          AND p.price BETWEEN t.target_price - 5 AND t.target_price + 5 AND p.mean_value IS NOT NULL) AS band_mean
FROM t CROSS JOIN f
