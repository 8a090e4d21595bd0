-- Snapshots of the 730 latest timestamps of each family and slice.
WITH s AS {{snapshots}},
d AS (SELECT family, slice, date FROM (SELECT DISTINCT family, slice, date FROM s) x
      QUALIFY row_number() OVER (PARTITION BY family, slice ORDER BY date DESC) <= 730)
SELECT s.* FROM s JOIN d USING (family, slice, date)
