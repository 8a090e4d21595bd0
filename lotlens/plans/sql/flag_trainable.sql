SELECT m.catalog_item_id, m.purchase_flag, m.competitor_id, coalesce(m.purchased_price_detail <= c.ceiling, false) AS train_flag
FROM {{master}} m LEFT JOIN {{ceilings}} c USING (full_component_code)
WHERE m.date >= TIMESTAMP '2024-01-01'
