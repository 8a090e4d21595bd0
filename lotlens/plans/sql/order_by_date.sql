SELECT catalog_item_id, purchase_flag, competitor_id, date,
       row_number() OVER (ORDER BY date NULLS FIRST, catalog_item_id NULLS FIRST, purchase_flag NULLS FIRST,
                                   competitor_id NULLS FIRST) AS seq
FROM {{assembled}} a
