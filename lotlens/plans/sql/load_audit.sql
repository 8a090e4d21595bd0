WITH m AS {{master}},
lots AS (SELECT DISTINCT * FROM lot_details),
std AS (SELECT garden_id, count(DISTINCT standardized_garden) AS n FROM garden_aliases
        WHERE garden_id IS NOT NULL GROUP BY garden_id),
seg AS (SELECT DISTINCT catalog_item_id FROM {{segmented}} s)
SELECT (SELECT min(date) FROM m) AS min_date, (SELECT max(date) FROM m) AS max_date,
       (SELECT count(*) FROM m WHERE purchase_flag = 'T') AS own_rows,
       (SELECT count(*) FROM (SELECT catalog_item_id FROM lot_details GROUP BY 1 HAVING count(*) > 1) r) AS repeated_lots,
       (SELECT count(DISTINCT garden_id) FROM lots WHERE garden_id NOT IN (SELECT garden_id FROM std WHERE n = 1))
         AS unmapped_gardens,
       (SELECT count(*) FROM m WHERE date IS NULL) AS undated_rows,
       (SELECT count(*) FROM lots WHERE sold_indicator IS DISTINCT FROM 'Y' AND sold_price IS NOT NULL) AS priced_unsold,
       (SELECT count(*) FROM lots WHERE catalog_item_id NOT IN (SELECT catalog_item_id FROM seg)) AS dropped_quantity_rows,
       (SELECT count(*) FROM std WHERE n > 1) AS conflicting_aliases
