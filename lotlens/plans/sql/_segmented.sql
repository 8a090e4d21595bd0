-- Lots joined to competitor purchases and split into buyer rows.
WITH lots AS {{lots}},
m AS {{agent_matches}},
comp AS {{competitors}},
names AS {{garden_names}},
attrs AS (
  SELECT l.catalog_item_id, l.catalog_header_id, l.buying_type_id, l.buying_channel_id,
         c.buying_center_code, n.garden_name, n.raw_garden_name, k.full_component_code, gr.grade_code,
         l.quality_variance, CASE WHEN l.buying_type_id = 1 THEN 'Auction' ELSE 'Private' END AS channel,
         l.invoice_wt, l.offer_price,
         coalesce(l.purchased_quantity, CASE WHEN m.agent_quantity > 0 THEN m.agent_quantity END) AS own,
         coalesce(l.purchased_price, l.sold_price) AS price,
         coalesce(l.confirmedbiddate, l.sale_date, l.offer_date) AS raw_date
  FROM lots l
  LEFT JOIN m ON m.auction_item_id = l.catalog_item_id
  LEFT JOIN components k ON k.full_component_id = l.final_component_id
  LEFT JOIN grades gr ON gr.grade_id = l.grade_id
  LEFT JOIN centres c ON c.buying_center_id = l.buying_center_id
  LEFT JOIN names n ON n.garden_id = l.garden_id),
enriched AS (
  SELECT a.*, CASE WHEN a.channel = 'Private' THEN CAST(CAST(a.raw_date AS DATE) AS TIMESTAMP) ELSE a.raw_date END AS date,
         p.competitor_id AS cid, p.purchased_quantity AS cq
  FROM attrs a LEFT JOIN comp p USING (catalog_item_id)),
rows_ AS (
  SELECT *, 'T' AS purchase_flag, 'N' AS split_flag, NULL::BIGINT AS competitor_id, own AS quantity
  FROM enriched WHERE own > 0 AND cq IS NULL
  UNION ALL
  SELECT *, 'C', 'N', cid, cq FROM enriched WHERE own IS NULL AND cq > 0
  UNION ALL
  SELECT DISTINCT ON (catalog_item_id) *, 'T', 'Y', NULL::BIGINT, own FROM enriched WHERE own > 0 AND cq > 0
  UNION ALL
  SELECT *, 'C', 'Y', cid, cq FROM enriched WHERE own > 0 AND cq > 0
  UNION ALL
  SELECT *, 'Not Sold', 'N', NULL::BIGINT, NULL::DOUBLE FROM enriched WHERE own IS NULL AND cq IS NULL)
SELECT * EXCLUDE (cid, cq) FROM rows_
