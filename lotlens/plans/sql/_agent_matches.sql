-- Agent lots linked to the single auction lot they were bought at (one-to-one only).
WITH lots AS {{lots}},
agents AS (
  SELECT catalog_item_id AS agent_item_id, purchased_quantity AS agent_quantity, lot_number AS k,
         buying_center_id AS c, weekofyear(offer_date) AS wk, isoyear(offer_date) AS yr,
         garden_id AS g, final_component_id AS f, grade_id AS e
  FROM lots WHERE buying_channel_id = 5 AND lot_number IS NOT NULL),
auctions AS (
  SELECT catalog_item_id AS auction_item_id, purchased_quantity AS auction_purchased_quantity,
         purchased_price AS auction_purchased_price, sale_date AS auction_sale_date, e_auction_lot_num AS k,
         buying_center_id AS c, weekofyear(sale_date) AS wk, isoyear(sale_date) AS yr,
         garden_id AS g, final_component_id AS f, grade_id AS e
  FROM lots WHERE buying_type_id = 1 AND purchased_price > 0 AND e_auction_lot_num IS NOT NULL),
pairs AS (
  SELECT a.agent_item_id, a.agent_quantity, u.auction_item_id, u.auction_purchased_quantity,
         u.auction_purchased_price, u.auction_sale_date
  FROM agents a JOIN auctions u
    ON a.k = u.k AND a.c = u.c AND a.wk = u.wk AND a.yr = u.yr
   AND a.g IS NOT DISTINCT FROM u.g AND a.f IS NOT DISTINCT FROM u.f AND a.e IS NOT DISTINCT FROM u.e)
SELECT * FROM pairs p
WHERE (SELECT count(*) FROM pairs q WHERE q.agent_item_id = p.agent_item_id) = 1
  AND (SELECT count(*) FROM pairs q WHERE q.auction_item_id = p.auction_item_id) = 1
