SELECT catalog_item_id,
       CASE WHEN quality_variance = '+' THEN 1 WHEN quality_variance = '=' THEN 0 ELSE -1 END AS rating_code,
       CASE WHEN buying_type_id = 1 THEN 'Auction' ELSE 'Private' END AS channel,
       CASE WHEN buying_type_id = 1 THEN 'U' ELSE 'P' END AS channel_code
FROM {{lots}} l
