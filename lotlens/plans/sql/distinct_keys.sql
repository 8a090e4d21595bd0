WITH m AS {{master}},
k AS (
  SELECT DISTINCT 'GC' AS family, garden_name AS key1, full_component_code AS key2 FROM m
  UNION SELECT 'GE', garden_name, grade_code FROM m
  UNION SELECT 'CR', full_component_code,
    CAST(CASE WHEN quality_variance = '+' THEN 1 WHEN quality_variance = '=' THEN 0 ELSE -1 END AS VARCHAR) FROM m
  UNION SELECT 'BC', buying_center_code, full_component_code FROM m),
kk AS (SELECT * FROM k WHERE key1 IS NOT NULL AND key2 IS NOT NULL)
SELECT family, key1, key2, count(*) OVER (PARTITION BY family) AS n_keys FROM kk
