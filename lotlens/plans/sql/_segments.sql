-- Default segment lists: components in id order, 26 Smooth, 50 Intermittent, then Lumpy bins of 9, 13, 15, 12, 23.
SELECT full_component_code,
       CASE WHEN pos <= 26 THEN 'Smooth' WHEN pos <= 76 THEN 'Intermittent' WHEN pos <= 85 THEN 'Lumpy_1'
            WHEN pos <= 98 THEN 'Lumpy_2' WHEN pos <= 113 THEN 'Lumpy_3' WHEN pos <= 125 THEN 'Lumpy_4'
            WHEN pos <= 148 THEN 'Lumpy_5' END AS segment
FROM (SELECT full_component_code, row_number() OVER (ORDER BY full_component_id) AS pos FROM components) c
