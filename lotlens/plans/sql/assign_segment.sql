SELECT full_component_code,
       CASE segment WHEN 'Smooth' THEN 'Smooth' WHEN 'Intermittent' THEN 'Intermittent' ELSE 'Lumpy' END AS quadrant,
       segment
FROM {{segments}} s
