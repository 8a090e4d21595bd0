WITH o AS {{valid_offers}}, f AS {{cutoff_features}}, v AS {{cutoff_value}}
SELECT o.catalog_item_id, f.name AS feature, v.value
FROM o CROSS JOIN f
LEFT JOIN v ON v.name = f.name
 AND v.key1 = CASE f.family WHEN 'CR' THEN o.material_code ELSE o.garden_name END
 AND v.key2 = CASE f.family WHEN 'GC' THEN o.material_code WHEN 'GE' THEN o.grade_code ELSE o.rc END
