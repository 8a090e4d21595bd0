SELECT l.catalog_item_id,
       coalesce(l.purchased_quantity, CASE WHEN m.agent_quantity > 0 THEN m.agent_quantity END) AS own_quantity,
       (l.purchased_quantity IS NULL AND coalesce(m.agent_quantity > 0, false)) AS backfilled
FROM (SELECT DISTINCT * FROM lot_details) l LEFT JOIN {{agent_matches}} m ON m.auction_item_id = l.catalog_item_id
