SELECT catalog_item_id, p AS model_prediction, rank AS model_rank_cr,
       CASE WHEN buying_type_id = 1 THEN 'Auction' ELSE 'Private' END AS channel, DATE '2024-07-01' AS run_date
FROM {{ranked}} r
