SELECT DISTINCT competitor_id, catalog_item_id, purchased_quantity
FROM rival_purchases WHERE competitor_id NOT IN (70001, 70002, 70003)
