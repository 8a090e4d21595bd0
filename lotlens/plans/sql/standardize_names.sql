SELECT l.catalog_item_id, l.garden_id, n.garden_name, coalesce(n.conflict, false) AS conflict
FROM (SELECT DISTINCT * FROM lot_details) l LEFT JOIN {{garden_names}} n USING (garden_id)
