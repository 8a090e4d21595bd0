WITH m AS (SELECT DISTINCT x.*, CAST(l.updated_at AS DATE) AS day
           FROM {{master}} x LEFT JOIN (SELECT DISTINCT catalog_item_id, updated_at FROM lot_details) l USING (catalog_item_id)),
marks AS (SELECT d.day, (SELECT max(date) FROM m a WHERE a.day < d.day) AS high_water FROM (SELECT DISTINCT day FROM m) d)
SELECT m.catalog_item_id, m.purchase_flag, m.competitor_id, m.date, k.high_water,
       CASE WHEN m.date IS NULL THEN 'null_date' ELSE 'late' END AS reason
FROM m JOIN marks k USING (day)
WHERE m.date IS NULL OR m.date <= k.high_water
