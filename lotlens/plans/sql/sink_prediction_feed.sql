SELECT catalog_item_id, catalog_header_id, buying_type_id, p AS model_prediction, rank AS model_rank_cr,
       coalesce(segment, 'Intermittent') || '_V-1-2' AS model_version, '2024-07-01 06:00:00' AS prediction_date,
       '2024-07-01 06:00:00_1' AS model_run_id
FROM {{ranked}} r
