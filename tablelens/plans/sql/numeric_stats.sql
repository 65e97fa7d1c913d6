-- key: column_name
-- Count, min, max, mean and sample std of each numeric column of observations, NaN as missing.
WITH v AS (
  SELECT obs_id::DOUBLE AS obs_id, dataset_id::DOUBLE AS dataset_id, file_id::DOUBLE AS file_id,
         units::DOUBLE AS units,
         CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS x1,
         CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS x2,
         CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS x3,
         amount, CASE WHEN isnan(y) THEN NULL ELSE y END AS y
  FROM observations
)
SELECT 'obs_id' AS column_name, count(obs_id) AS count, min(obs_id) AS min, max(obs_id) AS max, avg(obs_id) AS mean, stddev_samp(obs_id) AS std FROM v
UNION ALL SELECT 'dataset_id', count(dataset_id), min(dataset_id), max(dataset_id), avg(dataset_id), stddev_samp(dataset_id) FROM v
UNION ALL SELECT 'file_id', count(file_id), min(file_id), max(file_id), avg(file_id), stddev_samp(file_id) FROM v
UNION ALL SELECT 'units', count(units), min(units), max(units), avg(units), stddev_samp(units) FROM v
UNION ALL SELECT 'x1', count(x1), min(x1), max(x1), avg(x1), stddev_samp(x1) FROM v
UNION ALL SELECT 'x2', count(x2), min(x2), max(x2), avg(x2), stddev_samp(x2) FROM v
UNION ALL SELECT 'x3', count(x3), min(x3), max(x3), avg(x3), stddev_samp(x3) FROM v
UNION ALL SELECT 'amount', count(amount), min(amount)::DOUBLE, max(amount)::DOUBLE, (sum(amount)::DOUBLE / nullif(count(amount), 0)), stddev_samp(amount::DOUBLE) FROM v
UNION ALL SELECT 'y', count(y), min(y), max(y), avg(y), stddev_samp(y) FROM v
