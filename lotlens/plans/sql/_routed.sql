SELECT o.*, s.segment AS listed_segment, coalesce(s.segment, 'Intermittent') AS used_segment,
       coalesce(s.segment, 'Intermittent') || '_V-1-2' AS model_version
FROM {{valid_offers}} o LEFT JOIN {{segments}} s ON s.full_component_code = o.material_code
