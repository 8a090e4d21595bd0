WITH w AS (SELECT * FROM {{winsorized}} x WHERE clipped IS NOT NULL),
r AS (SELECT feature, min(clipped) AS lo, (max(clipped) - min(clipped)) / 30.0 AS width FROM w GROUP BY feature)
SELECT w.*, CAST(len(list_filter(range(30), lambda i: r.lo + CAST(i AS DOUBLE) * r.width <= w.clipped)) - 1 AS INTEGER) AS bin
FROM w JOIN r USING (feature)
