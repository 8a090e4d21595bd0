SELECT l.catalog_item_id, p.competitor_id, p.purchased_quantity AS competitor_quantity, l.buying_type_id,
       l.buying_channel_id, c.buying_center_code, k.full_component_code, gr.grade_code, g.garden_name
FROM {{lots}} l
LEFT JOIN {{competitors}} p USING (catalog_item_id)
LEFT JOIN components k ON k.full_component_id = l.final_component_id
LEFT JOIN grades gr ON gr.grade_id = l.grade_id
LEFT JOIN centres c ON c.buying_center_id = l.buying_center_id
LEFT JOIN gardens g ON g.garden_id = l.garden_id
