WITH o AS {{cold_start}},
f AS (SELECT * FROM {{cutoff_features}} x WHERE family = 'GC'),
v AS {{cutoff_value}},
mk AS {{market_at_cutoff}},
pp AS {{price_points}},
cmean AS (SELECT full_component_code, feature, avg(mean_value) AS cm FROM pp GROUP BY ALL),
vals AS (
  SELECT o.catalog_item_id, o.material_code, o.target_price, f.name AS feature, v.value
  FROM o CROSS JOIN f LEFT JOIN v ON v.name = f.name AND v.key1 = o.garden_name AND v.key2 = o.material_code
  UNION ALL
  SELECT o.catalog_item_id, o.material_code, o.target_price, 'A_U_B_C_PD_MA2', mk.value
  FROM o LEFT JOIN mk ON mk.feature = 'A_U_B_C_PD_MA2' AND mk.buying_center_code = o.buying_center
                     AND mk.full_component_code = o.material_code
  UNION ALL
  SELECT o.catalog_item_id, o.material_code, o.target_price, 'T_P_A_C_PD_MA20', mk.value
  FROM o LEFT JOIN mk ON mk.feature = 'T_P_A_C_PD_MA20' AND mk.full_component_code = o.material_code)
SELECT vals.catalog_item_id, vals.feature,
       coalesce(vals.value, CASE WHEN b.band_mean > 0 THEN b.band_mean END, cmean.cm) AS filled
FROM vals
LEFT JOIN {{band_means}} b ON b.material_code = vals.material_code AND b.target_price = vals.target_price
                          AND b.feature = vals.feature
LEFT JOIN cmean ON cmean.full_component_code = vals.material_code AND cmean.feature = vals.feature
