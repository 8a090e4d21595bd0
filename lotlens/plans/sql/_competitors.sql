-- Competitor purchases without own ids, without agent rows that record a matched agent purchase.
WITH rp AS (
  SELECT DISTINCT competitor_id, catalog_item_id, purchased_quantity FROM rival_purchases
  WHERE competitor_id NOT IN (70001, 70002, 70003)),
m AS {{agent_matches}},
tagged AS (
  SELECT rp.*, r.competitor_name, coalesce(r.is_privateagent = 1, false) AS is_agent, m.agent_quantity
  FROM rp LEFT JOIN rivals r USING (competitor_id)
  LEFT JOIN m ON m.auction_item_id = rp.catalog_item_id),
hit AS (
  SELECT DISTINCT competitor_id, catalog_item_id FROM tagged
  WHERE is_agent AND agent_quantity IS NOT NULL AND purchased_quantity = agent_quantity)
SELECT t.competitor_id, t.catalog_item_id, t.purchased_quantity,
       CASE WHEN t.is_agent THEN NULL ELSE t.competitor_name END AS competitor_name
FROM tagged t
WHERE NOT EXISTS (SELECT 1 FROM hit h WHERE h.competitor_id = t.competitor_id AND h.catalog_item_id = t.catalog_item_id)
