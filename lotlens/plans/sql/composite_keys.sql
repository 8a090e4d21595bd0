SELECT catalog_item_id, purchase_flag, competitor_id,
       garden_name || '_' || full_component_code AS gc, garden_name || '_' || grade_code AS ge,
       full_component_code || '_' ||
         CAST(CASE WHEN quality_variance = '+' THEN 1 WHEN quality_variance = '=' THEN 0 ELSE -1 END AS VARCHAR) AS cr,
       buying_center_code || '_' || full_component_code AS bc
FROM {{master}} m
