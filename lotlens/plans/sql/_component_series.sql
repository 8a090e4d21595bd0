-- The market series of all buyers and channels at component level.
SELECT date, NULL::VARCHAR AS buying_center_code, full_component_code, avg(price) AS ap, sum(qty) AS pq,
       sum(value) AS pv, sum(wt) AS iw, count(*) AS nl
FROM {{rollup}} r GROUP BY date, full_component_code
