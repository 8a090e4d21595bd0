-- Garden id -> standard name when its alias rows agree on one, else the raw name.
WITH std AS (
  SELECT garden_id, count(DISTINCT standardized_garden) AS n, min(standardized_garden) AS name
  FROM garden_aliases WHERE garden_id IS NOT NULL GROUP BY garden_id),
ids AS (SELECT garden_id FROM gardens UNION SELECT garden_id FROM std)
SELECT ids.garden_id,
       CASE WHEN std.n = 1 THEN std.name ELSE g.garden_name END AS garden_name,
       coalesce(std.n > 1, false) AS conflict,
       g.garden_name AS raw_garden_name
FROM ids LEFT JOIN std USING (garden_id) LEFT JOIN gardens g USING (garden_id)
