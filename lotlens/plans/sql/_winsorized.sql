WITH l AS {{recent_long}},
b AS (SELECT feature, quantile_cont(value, 0.01) AS p1, quantile_cont(value, 0.99) AS p99
      FROM l WHERE value IS NOT NULL GROUP BY feature)
SELECT l.*, b.p1, b.p99, CASE WHEN l.value IS NOT NULL THEN least(greatest(l.value, b.p1), b.p99) END AS clipped
FROM l LEFT JOIN b USING (feature)
