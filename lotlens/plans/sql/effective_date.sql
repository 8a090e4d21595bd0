SELECT catalog_item_id, channel,
       CASE WHEN channel = 'Private' THEN CAST(CAST(d AS DATE) AS TIMESTAMP) ELSE d END AS date
FROM (SELECT catalog_item_id, CASE WHEN buying_type_id = 1 THEN 'Auction' ELSE 'Private' END AS channel,
             coalesce(confirmedbiddate, sale_date, offer_date) AS d
      FROM {{lots}} l) x
