SELECT m.catalog_item_id, m.purchase_flag, m.competitor_id,
       (SELECT min(cluster) FROM component_clusters c WHERE c.full_component_code = m.full_component_code) AS cluster,
       (SELECT min(code) FROM grade_codes g WHERE g.key = m.full_component_code || '_' || m.grade_code) AS code
FROM {{master}} m
