-- key: obs_id
-- Observations with a date, one per id, with uniform regions and no NaN.
WITH o AS (SELECT DISTINCT ON (obs_id) * FROM observations),
d AS (SELECT *, CASE WHEN regexp_matches(trim(observed_on), '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN try_strptime(substr(trim(observed_on), 1, 10), '%Y-%m-%d')::DATE END AS date FROM o)
SELECT obs_id, dataset_id, file_id, date AS observed_on, ingested_at, site, nullif(lower(trim(region)), '') AS region, grade, units,
       CASE WHEN NOT isnan(x1) THEN x1 END AS x1, CASE WHEN NOT isnan(x2) THEN x2 END AS x2, CASE WHEN NOT isnan(x3) THEN x3 END AS x3,
       amount, flagged, CASE WHEN NOT isnan(y) THEN y END AS y, note
FROM d WHERE date IS NOT NULL
