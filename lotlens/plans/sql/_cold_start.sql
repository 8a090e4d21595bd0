-- Valid offers with their target price: the key's last garden+component price, else a component-by-garden estimate.
WITH h AS {{priced_history}},
last AS (SELECT key1, key2, arg_max(ap, date) AS last_ap FROM {{snapshots@history}} s
         WHERE family = 'GC' AND slice = 'A_A' AND ap IS NOT NULL GROUP BY key1, key2),
cm AS (SELECT full_component_code, avg(purchased_price_detail) AS cm FROM h GROUP BY 1),
gm AS (SELECT garden_name, avg(purchased_price_detail) AS gm FROM h GROUP BY 1)
SELECT o.*,
       coalesce(last.last_ap, CASE WHEN gm.gm IS NULL THEN cm.cm
                                   ELSE cm.cm * gm.gm / (SELECT avg(purchased_price_detail) FROM h) END) AS target_price
FROM {{valid_offers}} o
LEFT JOIN last ON last.key1 = o.garden_name AND last.key2 = o.material_code
LEFT JOIN cm ON cm.full_component_code = o.material_code
LEFT JOIN gm ON gm.garden_name = o.garden_name
