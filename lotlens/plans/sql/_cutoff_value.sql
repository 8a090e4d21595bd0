-- Strict mean of the newest n values of a feature's measure at the cutoff.
SELECT l.name, l.key1, l.key2,
       CASE WHEN len(v) >= n THEN list_avg(list_slice(v, 1, n)) END AS value
FROM (SELECT l.*, f.name, f.n,
             CASE f.measure WHEN 'AP' THEN l.aps WHEN 'PD' THEN l.pds WHEN 'PQ' THEN l.pqs ELSE l.iws END AS v
      FROM {{cutoff_lists@history}} l JOIN {{cutoff_features}} f ON f.family = l.family AND f.slice = l.slice) l
