-- key: dataset_id, column_name
-- Count, min, max, mean and sample std of each measure column per dataset, NaN as missing.
WITH v AS (
  SELECT dataset_id, units::DOUBLE AS units, CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS x1,
         CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS x2, CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS x3,
         amount, CASE WHEN isnan(y) THEN NULL ELSE y END AS y
  FROM observations
)
SELECT dataset_id, 'units' AS column_name, count(units) AS count, min(units) AS min, max(units) AS max, avg(units) AS mean, stddev_samp(units) AS std FROM v GROUP BY 1
UNION ALL SELECT dataset_id, 'x1', count(x1), min(x1), max(x1), avg(x1), stddev_samp(x1) FROM v GROUP BY 1
UNION ALL SELECT dataset_id, 'x2', count(x2), min(x2), max(x2), avg(x2), stddev_samp(x2) FROM v GROUP BY 1
UNION ALL SELECT dataset_id, 'x3', count(x3), min(x3), max(x3), avg(x3), stddev_samp(x3) FROM v GROUP BY 1
UNION ALL SELECT dataset_id, 'amount', count(amount), min(amount)::DOUBLE, max(amount)::DOUBLE, sum(amount)::DOUBLE / nullif(count(amount), 0), stddev_samp(amount::DOUBLE) FROM v GROUP BY 1
UNION ALL SELECT dataset_id, 'y', count(y), min(y), max(y), avg(y), stddev_samp(y) FROM v GROUP BY 1
