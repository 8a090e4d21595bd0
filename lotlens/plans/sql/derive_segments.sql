-- Demand quadrant and segment of every component, from the lots we bought before the run date.
WITH lots AS (
  SELECT full_component_code, catalog_item_id, min(date) AS date, max(purchased_quantity_detail) AS q
  FROM {{history}} h WHERE purchase_flag = 'T' GROUP BY ALL),
w AS (SELECT full_component_code, date_trunc('week', date) AS week, coalesce(sum(q), 0.0) AS q FROM lots GROUP BY ALL),
d AS (
  SELECT full_component_code, date_diff('day', min(week), date_trunc('week', DATE '2024-06-30')) // 7 + 1 AS weeks,
         count(*) AS active_weeks, sum(q) AS volume, pow(stddev_pop(q) / nullif(avg(q), 0), 2) AS cv2
  FROM w GROUP BY full_component_code),
x AS (
  SELECT c.full_component_code, coalesce(weeks, 0) AS weeks, coalesce(active_weeks, 0) AS active_weeks,
         weeks / active_weeks AS avg_interval, cv2, volume
  FROM (SELECT DISTINCT full_component_code FROM components) c LEFT JOIN d USING (full_component_code)),
y AS (SELECT *, CASE WHEN cv2 < 0.49 AND avg_interval < 1.32 THEN 'Smooth' WHEN cv2 < 0.49 THEN 'Intermittent' ELSE 'Lumpy' END AS quadrant FROM x)
SELECT full_component_code, weeks, active_weeks, avg_interval, cv2, quadrant,
       CASE WHEN quadrant <> 'Lumpy' THEN quadrant
            WHEN active_weeks > 0 THEN 'Lumpy_' || ntile(5) OVER (PARTITION BY quadrant, active_weeks > 0 ORDER BY volume DESC, full_component_code)
       END AS segment
FROM y
