WITH RECURSIVE s AS (
  SELECT slice, key1, key2, date, ap, row_number() OVER (PARTITION BY slice, key1, key2 ORDER BY date) AS rn
  FROM {{snapshots}} x WHERE family = 'GC' AND ap IS NOT NULL),
r AS (
  SELECT slice, key1, key2, date, rn, round_even(ap, 0) AS pd FROM s WHERE rn = 1
  UNION ALL
  SELECT s.slice, s.key1, s.key2, s.date, s.rn, round_even(s.ap - r.pd, 0)
  FROM r JOIN s ON s.slice = r.slice AND s.key1 = r.key1 AND s.key2 = r.key2 AND s.rn = r.rn + 1)
SELECT slice, key1, key2, date, pd + 0.0 AS pd FROM r
