SELECT catalog_item_id, purchase_flag, competitor_id, buying_channel_id, full_component_code
FROM {{segmented}} s
WHERE buying_channel_id IS DISTINCT FROM 5 AND purchase_flag <> 'Not Sold' AND full_component_code IS NOT NULL
