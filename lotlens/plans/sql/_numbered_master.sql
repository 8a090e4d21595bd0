-- The master with a row number that is the same however often it is computed.
SELECT row_number() OVER (ORDER BY catalog_item_id, purchase_flag, split_flag, competitor_id NULLS FIRST,
                                   purchased_quantity_detail NULLS FIRST, date NULLS FIRST) AS rid, *
FROM {{master}} x
