-- Distinct history rows before the run date that carry a price.
SELECT DISTINCT * FROM {{master}} m WHERE date < TIMESTAMP '2024-07-01' AND purchased_price_detail IS NOT NULL
