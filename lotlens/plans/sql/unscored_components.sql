SELECT material_code, count(*) AS offers FROM {{routed}} r WHERE listed_segment IS NULL GROUP BY material_code
