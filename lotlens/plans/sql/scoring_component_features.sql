WITH o AS {{valid_offers}}, f AS {{scoring_features}},
v AS (SELECT f.name, l.key1, l.key2,
             CASE WHEN len(x) >= f.n THEN list_avg(list_slice(x, 1, f.n)) END AS value
      FROM (SELECT l.*, f.name AS fname,
                   CASE f.measure WHEN 'AP' THEN l.aps WHEN 'PD' THEN l.pds WHEN 'PQ' THEN l.pqs ELSE l.iws END AS x
            FROM {{cutoff_lists@history}} l JOIN {{scoring_features}} f ON f.family = l.family AND f.slice = l.slice) l
      JOIN {{scoring_features}} f ON f.name = l.fname)
SELECT o.catalog_item_id, f.name AS feature, v.value
FROM o CROSS JOIN f
LEFT JOIN v ON v.name = f.name AND v.key1 = o.garden_name AND v.key2 = o.material_code
