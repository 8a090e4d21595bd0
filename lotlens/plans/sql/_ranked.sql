-- Stand-in predictions (target price to 2 decimals) ranked within component and rating, with the model version.
SELECT r.*, p, CAST(dense_rank() OVER (PARTITION BY material_code, rc ORDER BY p) AS INTEGER) AS rank
FROM (SELECT c.*, round_even(c.target_price, 2) + 0.0 AS p, s.segment
      FROM {{cold_start}} c LEFT JOIN {{segments}} s ON s.full_component_code = c.material_code) r
WHERE p IS NOT NULL
