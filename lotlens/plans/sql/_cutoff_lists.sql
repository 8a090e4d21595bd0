-- Per family, slice and key: its last 15 prices, price steps, quantities and weights before the cutoff, newest first.
WITH s AS (SELECT * FROM {{snapshots}} x),
d AS (SELECT *, round_even(ap - coalesce(lag(ap) OVER (PARTITION BY family, slice, key1, key2 ORDER BY date), 0.0), 0) + 0.0 AS pd
      FROM s WHERE ap IS NOT NULL),
priced AS (SELECT family, slice, key1, key2, list(ap ORDER BY date DESC) AS aps, list(pd ORDER BY date DESC) AS pds
           FROM d GROUP BY ALL),
every AS (SELECT family, slice, key1, key2, list(pq ORDER BY date DESC) AS pqs, list(iw ORDER BY date DESC) AS iws
          FROM s GROUP BY ALL)
SELECT e.family, e.slice, e.key1, e.key2, p.aps, p.pds, e.pqs, e.iws
FROM every e LEFT JOIN priced p USING (family, slice, key1, key2)
