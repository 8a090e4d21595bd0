-- Every offer with its rejection reason, garden name and rating code.
WITH names AS (SELECT garden_code, count(DISTINCT standardized_garden) AS n, min(standardized_garden) AS name
               FROM garden_aliases GROUP BY garden_code)
SELECT o.*,
       CASE WHEN o.material_code IS NULL OR trim(o.material_code) = '' THEN 'no_component'
            WHEN o.garden_code IS NULL OR names.garden_code IS NULL THEN 'no_garden' END AS reason,
       coalesce(CASE WHEN names.n = 1 THEN names.name END, o.garden_code) AS garden_name,
       CAST(CASE WHEN o.quality_variance = '+' THEN 1 WHEN o.quality_variance = '=' THEN 0 ELSE -1 END AS VARCHAR) AS rc
FROM offers o LEFT JOIN names USING (garden_code)
