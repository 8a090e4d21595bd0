-- Per priced snapshot: the last 15 prices and rounded price steps of its series, newest last.
WITH s AS (SELECT * FROM {{snapshots}} x WHERE ap IS NOT NULL),
d AS (
  SELECT *, round_even(ap - coalesce(lag(ap) OVER (PARTITION BY family, slice, key1, key2 ORDER BY date), 0.0), 0) + 0.0 AS pd
  FROM s)
SELECT family, slice, key1, key2, date, ap, pd,
       list(ap) OVER w AS aps, list(pd) OVER w AS pds
FROM d
WINDOW w AS (PARTITION BY family, slice, key1, key2 ORDER BY date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
