-- Each entity feature's strict moving mean at every priced snapshot of its slice.
WITH l AS {{feature_lists}}, f AS {{entity_features}},
j AS (SELECT f.name, f.n, l.key1, l.key2, l.date, CASE WHEN f.measure = 'AP' THEN l.aps ELSE l.pds END AS vals
      FROM l JOIN f ON f.family = l.family AND f.slice = l.slice)
SELECT name, key1, key2, date,
       CASE WHEN len(vals) >= n THEN list_avg(list_slice(vals, len(vals) - n + 1, len(vals))) END AS value
FROM j
