-- Every dated master row (numbered) with each entity feature at the latest snapshot strictly before it.
WITH m AS (
  SELECT *,
         CAST(CASE WHEN quality_variance = '+' THEN 1 WHEN quality_variance = '=' THEN 0 ELSE -1 END AS VARCHAR) AS rc
  FROM {{numbered_master}} x WHERE date IS NOT NULL),
f AS {{entity_features}},
mf AS (
  SELECT m.rid, m.catalog_item_id, m.purchase_flag, m.competitor_id, m.date, f.name,
         CASE f.family WHEN 'GC' THEN m.garden_name WHEN 'GE' THEN m.garden_name ELSE m.full_component_code END AS k1,
         CASE f.family WHEN 'GC' THEN m.full_component_code WHEN 'GE' THEN m.grade_code ELSE m.rc END AS k2
  FROM m CROSS JOIN f),
st AS {{feature_state}}
SELECT mf.rid, mf.catalog_item_id, mf.purchase_flag, mf.competitor_id, mf.date, mf.name, st.value
FROM mf ASOF LEFT JOIN st ON st.name = mf.name AND st.key1 = mf.k1 AND st.key2 = mf.k2 AND mf.date > st.date
