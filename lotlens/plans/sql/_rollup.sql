-- Market totals per date, buyer, channel, centre and component.
SELECT date, week_num, year, buyer, channel_code, buying_center_code, full_component_code,
       coalesce(sum(invoice_wt), 0.0) AS wt, coalesce(sum(purchased_quantity_detail), 0.0) AS qty,
       coalesce(sum(purchases_value), 0.0) AS value, avg(purchased_price_detail) AS price, count(*) AS lots
FROM (SELECT *, CASE purchase_flag WHEN 'T' THEN 'T' WHEN 'C' THEN 'O' END AS buyer,
             CASE WHEN channel = 'Auction' THEN 'U' ELSE 'P' END AS channel_code FROM {{master}} m) x
WHERE date IS NOT NULL AND buyer IS NOT NULL AND buying_center_code IS NOT NULL AND full_component_code IS NOT NULL
GROUP BY ALL
