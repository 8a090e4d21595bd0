SELECT catalog_item_id, coalesce(purchased_price, sold_price) AS price,
       purchased_quantity * coalesce(purchased_price, sold_price) AS value
FROM (SELECT DISTINCT * FROM lot_details) d
