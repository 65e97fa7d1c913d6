-- key: dataset_id, column_name
-- Missing values per dataset and column of observations.
WITH c AS (
  SELECT dataset_id, 'obs_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE obs_id IS NULL) AS null_count FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'file_id', count(*), count(*) FILTER (WHERE file_id IS NULL) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'observed_on', count(*), count(*) FILTER (WHERE observed_on IS NULL) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'ingested_at', count(*), count(*) FILTER (WHERE ingested_at IS NULL) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'site', count(*), count(*) FILTER (WHERE site IS NULL) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'region', count(*), count(*) FILTER (WHERE region IS NULL) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'grade', count(*), count(*) FILTER (WHERE grade IS NULL) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'units', count(*), count(*) FILTER (WHERE units IS NULL) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'x1', count(*), count(*) FILTER (WHERE x1 IS NULL OR isnan(x1)) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'x2', count(*), count(*) FILTER (WHERE x2 IS NULL OR isnan(x2)) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'x3', count(*), count(*) FILTER (WHERE x3 IS NULL OR isnan(x3)) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'amount', count(*), count(*) FILTER (WHERE amount IS NULL) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'flagged', count(*), count(*) FILTER (WHERE flagged IS NULL) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'y', count(*), count(*) FILTER (WHERE y IS NULL OR isnan(y)) FROM observations GROUP BY 1
  UNION ALL SELECT dataset_id, 'note', count(*), count(*) FILTER (WHERE note IS NULL) FROM observations GROUP BY 1
)
SELECT dataset_id, column_name, rows, null_count, round(100.0 * null_count / rows, 2) AS null_percentage FROM c
