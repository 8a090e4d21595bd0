WITH a AS {{assembled}}, m AS {{master}}, c AS {{ceilings}},
x AS (SELECT a.*, coalesce(a.purchased_price_detail <= c.ceiling, false) AS tf
      FROM a LEFT JOIN c USING (full_component_code)
      WHERE a.date >= TIMESTAMP '2024-01-01' AND a.channel = 'Auction'
        AND a.full_component_code IN (SELECT full_component_code FROM m WHERE purchase_flag = 'T')),
y AS (SELECT *, CASE WHEN date <= TIMESTAMP '2024-03-01' AND tf THEN 'train'
                     WHEN date > TIMESTAMP '2024-03-01' AND tf THEN 'test' END AS split FROM x)
SELECT catalog_item_id, purchase_flag, competitor_id, date, split FROM y WHERE split IS NOT NULL
