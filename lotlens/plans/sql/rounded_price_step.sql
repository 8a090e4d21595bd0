SELECT slice, key1, key2, date,
       round_even(ap - coalesce(lag(ap) OVER (PARTITION BY slice, key1, key2 ORDER BY date), 0.0), 0) + 0.0 AS pd
FROM {{snapshots}} s WHERE family = 'GC' AND ap IS NOT NULL
