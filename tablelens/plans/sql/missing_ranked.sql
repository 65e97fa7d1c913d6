-- key: column_name
-- Columns of observations with missing values, worst first.
WITH n AS (SELECT count(*) AS rows FROM observations),
c AS (
  SELECT 'file_id' AS column_name, count(*) FILTER (WHERE file_id IS NULL) AS null_count FROM observations
  UNION ALL SELECT 'observed_on', count(*) FILTER (WHERE observed_on IS NULL) FROM observations
  UNION ALL SELECT 'site', count(*) FILTER (WHERE site IS NULL) FROM observations
  UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM observations
  UNION ALL SELECT 'grade', count(*) FILTER (WHERE grade IS NULL) FROM observations
  UNION ALL SELECT 'units', count(*) FILTER (WHERE units IS NULL) FROM observations
  UNION ALL SELECT 'x1', count(*) FILTER (WHERE x1 IS NULL OR isnan(x1)) FROM observations
  UNION ALL SELECT 'x2', count(*) FILTER (WHERE x2 IS NULL OR isnan(x2)) FROM observations
  UNION ALL SELECT 'x3', count(*) FILTER (WHERE x3 IS NULL OR isnan(x3)) FROM observations
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM observations
  UNION ALL SELECT 'flagged', count(*) FILTER (WHERE flagged IS NULL) FROM observations
  UNION ALL SELECT 'y', count(*) FILTER (WHERE y IS NULL OR isnan(y)) FROM observations
  UNION ALL SELECT 'note', count(*) FILTER (WHERE note IS NULL) FROM observations
  UNION ALL SELECT 'obs_id', count(*) FILTER (WHERE obs_id IS NULL) FROM observations
  UNION ALL SELECT 'dataset_id', count(*) FILTER (WHERE dataset_id IS NULL) FROM observations
  UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM observations
), p AS (
  SELECT column_name, null_count, round(100.0 * null_count / rows, 2) AS null_percentage FROM c, n WHERE null_count > 0
)
SELECT row_number() OVER (ORDER BY null_percentage DESC, null_count DESC, column_name) AS rank,
       column_name, null_count, null_percentage
FROM p
