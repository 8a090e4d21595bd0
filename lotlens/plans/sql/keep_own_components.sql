WITH m AS {{master}}
SELECT catalog_item_id, purchase_flag, competitor_id, full_component_code FROM {{assembled}} a
WHERE full_component_code IN (SELECT full_component_code FROM m WHERE purchase_flag = 'T')
