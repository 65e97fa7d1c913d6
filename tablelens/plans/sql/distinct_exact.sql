-- key: column_name
-- Exact distinct values per column of observations, missing counted as one value.
WITH n AS (SELECT count(*) AS rows FROM observations),
c AS (
  SELECT 'obs_id' AS column_name, count(DISTINCT obs_id) + max((obs_id IS NULL)::INT) AS u FROM observations
  UNION ALL SELECT 'dataset_id', count(DISTINCT dataset_id) + max((dataset_id IS NULL)::INT) FROM observations
  UNION ALL SELECT 'file_id', count(DISTINCT file_id) + max((file_id IS NULL)::INT) FROM observations
  UNION ALL SELECT 'observed_on', count(DISTINCT observed_on) + max((observed_on IS NULL)::INT) FROM observations
  UNION ALL SELECT 'ingested_at', count(DISTINCT ingested_at) + max((ingested_at IS NULL)::INT) FROM observations
  UNION ALL SELECT 'site', count(DISTINCT site) + max((site IS NULL)::INT) FROM observations
  UNION ALL SELECT 'region', count(DISTINCT region) + max((region IS NULL)::INT) FROM observations
  UNION ALL SELECT 'grade', count(DISTINCT grade) + max((grade IS NULL)::INT) FROM observations
  UNION ALL SELECT 'units', count(DISTINCT units) + max((units IS NULL)::INT) FROM observations
  UNION ALL SELECT 'x1', count(DISTINCT CASE WHEN isnan(x1) THEN NULL ELSE x1 END) + max((x1 IS NULL OR isnan(x1))::INT) FROM observations
  UNION ALL SELECT 'x2', count(DISTINCT CASE WHEN isnan(x2) THEN NULL ELSE x2 END) + max((x2 IS NULL OR isnan(x2))::INT) FROM observations
  UNION ALL SELECT 'x3', count(DISTINCT CASE WHEN isnan(x3) THEN NULL ELSE x3 END) + max((x3 IS NULL OR isnan(x3))::INT) FROM observations
  UNION ALL SELECT 'amount', count(DISTINCT amount) + max((amount IS NULL)::INT) FROM observations
  UNION ALL SELECT 'flagged', count(DISTINCT flagged) + max((flagged IS NULL)::INT) FROM observations
  UNION ALL SELECT 'y', count(DISTINCT CASE WHEN isnan(y) THEN NULL ELSE y END) + max((y IS NULL OR isnan(y))::INT) FROM observations
  UNION ALL SELECT 'note', count(DISTINCT note) + max((note IS NULL)::INT) FROM observations
)
SELECT column_name, u AS unique_values, CASE WHEN rows = 0 THEN 0.0 ELSE round(u / rows, 4) END AS uniqueness_ratio FROM c, n
