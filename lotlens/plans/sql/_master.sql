-- The purchase history: one row per sold lot and buyer.
SELECT catalog_item_id, catalog_header_id, buying_type_id, buying_center_code, garden_name,
       full_component_code, grade_code, quality_variance, channel, purchase_flag, split_flag,
       competitor_id, invoice_wt, offer_price, quantity AS purchased_quantity_detail,
       price AS purchased_price_detail, quantity * price AS purchases_value, date,
       CAST(weekofyear(date) AS INTEGER) AS week_num, CAST(year(date) AS INTEGER) AS year
FROM {{segmented}} s
WHERE buying_channel_id IS DISTINCT FROM 5 AND purchase_flag <> 'Not Sold' AND full_component_code IS NOT NULL
