WITH s AS (SELECT * FROM {{snapshots}} x WHERE family = 'GC'),
p AS (
  SELECT slice, key1, key2, date,
         CASE WHEN count(ap) OVER w = 2 THEN avg(ap) OVER w END AS ma_ap
  FROM s WHERE ap IS NOT NULL
  WINDOW w AS (PARTITION BY slice, key1, key2 ORDER BY date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)),
u AS (SELECT slice, key1, key2, date FROM s WHERE ap IS NULL)
SELECT * FROM p
UNION ALL
SELECT u.slice, u.key1, u.key2, u.date, p.ma_ap
FROM u ASOF LEFT JOIN p ON p.slice = u.slice AND p.key1 = u.key1 AND p.key2 = u.key2 AND u.date > p.date
