-- key: column_name
-- The full profile of observations: one row per column with size, missing, exact distinct, numeric summaries and correlations.
SELECT column_name, position, dtype, num_rows, null_count, null_percentage, unique_values, uniqueness_ratio,
       s1 AS min, s2 AS max, s3 AS mean, s4 AS std, correlations FROM (
SELECT 'obs_id' AS column_name, 1 AS position, 'bigint' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE obs_id IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE obs_id IS NULL) / count(*), 2) AS null_percentage, (count(DISTINCT obs_id) + max((obs_id IS NULL)::INT)) AS unique_values, round((count(DISTINCT obs_id) + max((obs_id IS NULL)::INT)) / count(*), 4) AS uniqueness_ratio, min((obs_id)::DOUBLE), max((obs_id)::DOUBLE), avg((obs_id)::DOUBLE), stddev_samp((obs_id)::DOUBLE), [{'other': 'dataset_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL AND (dataset_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((obs_id)::DOUBLE, (dataset_id)::DOUBLE), 4) END FROM observations)}, {'other': 'file_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL AND (file_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((obs_id)::DOUBLE, (file_id)::DOUBLE), 4) END FROM observations)}, {'other': 'units', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL AND (units)::DOUBLE IS NOT NULL) < 2 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 OR var_samp((units)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((obs_id)::DOUBLE, (units)::DOUBLE), 4) END FROM observations)}, {'other': 'x1', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((obs_id)::DOUBLE, (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x2', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((obs_id)::DOUBLE, (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x3', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((obs_id)::DOUBLE, (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE), 4) END FROM observations)}, {'other': 'amount', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL AND (amount)::DOUBLE IS NOT NULL) < 2 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 OR var_samp((amount)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((obs_id)::DOUBLE, (amount)::DOUBLE), 4) END FROM observations)}, {'other': 'y', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) < 2 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((obs_id)::DOUBLE, (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE), 4) END FROM observations)}] AS correlations FROM observations
UNION ALL SELECT 'dataset_id' AS column_name, 2 AS position, 'bigint' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE dataset_id IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE dataset_id IS NULL) / count(*), 2) AS null_percentage, (count(DISTINCT dataset_id) + max((dataset_id IS NULL)::INT)) AS unique_values, round((count(DISTINCT dataset_id) + max((dataset_id IS NULL)::INT)) / count(*), 4) AS uniqueness_ratio, min((dataset_id)::DOUBLE), max((dataset_id)::DOUBLE), avg((dataset_id)::DOUBLE), stddev_samp((dataset_id)::DOUBLE), [{'other': 'obs_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL AND (obs_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((dataset_id)::DOUBLE, (obs_id)::DOUBLE), 4) END FROM observations)}, {'other': 'file_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL AND (file_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((dataset_id)::DOUBLE, (file_id)::DOUBLE), 4) END FROM observations)}, {'other': 'units', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL AND (units)::DOUBLE IS NOT NULL) < 2 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 OR var_samp((units)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((dataset_id)::DOUBLE, (units)::DOUBLE), 4) END FROM observations)}, {'other': 'x1', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((dataset_id)::DOUBLE, (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x2', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((dataset_id)::DOUBLE, (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x3', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((dataset_id)::DOUBLE, (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE), 4) END FROM observations)}, {'other': 'amount', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL AND (amount)::DOUBLE IS NOT NULL) < 2 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 OR var_samp((amount)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((dataset_id)::DOUBLE, (amount)::DOUBLE), 4) END FROM observations)}, {'other': 'y', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) < 2 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((dataset_id)::DOUBLE, (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE), 4) END FROM observations)}] AS correlations FROM observations
UNION ALL SELECT 'file_id' AS column_name, 3 AS position, 'bigint' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE file_id IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE file_id IS NULL) / count(*), 2) AS null_percentage, (count(DISTINCT file_id) + max((file_id IS NULL)::INT)) AS unique_values, round((count(DISTINCT file_id) + max((file_id IS NULL)::INT)) / count(*), 4) AS uniqueness_ratio, min((file_id)::DOUBLE), max((file_id)::DOUBLE), avg((file_id)::DOUBLE), stddev_samp((file_id)::DOUBLE), [{'other': 'obs_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL AND (obs_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((file_id)::DOUBLE, (obs_id)::DOUBLE), 4) END FROM observations)}, {'other': 'dataset_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL AND (dataset_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((file_id)::DOUBLE, (dataset_id)::DOUBLE), 4) END FROM observations)}, {'other': 'units', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL AND (units)::DOUBLE IS NOT NULL) < 2 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 OR var_samp((units)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((file_id)::DOUBLE, (units)::DOUBLE), 4) END FROM observations)}, {'other': 'x1', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((file_id)::DOUBLE, (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x2', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((file_id)::DOUBLE, (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x3', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((file_id)::DOUBLE, (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE), 4) END FROM observations)}, {'other': 'amount', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL AND (amount)::DOUBLE IS NOT NULL) < 2 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 OR var_samp((amount)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((file_id)::DOUBLE, (amount)::DOUBLE), 4) END FROM observations)}, {'other': 'y', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) < 2 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((file_id)::DOUBLE, (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE), 4) END FROM observations)}] AS correlations FROM observations
UNION ALL SELECT 'observed_on' AS column_name, 4 AS position, 'string' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE observed_on IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE observed_on IS NULL) / count(*), 2) AS null_percentage, (count(DISTINCT observed_on) + max((observed_on IS NULL)::INT)) AS unique_values, round((count(DISTINCT observed_on) + max((observed_on IS NULL)::INT)) / count(*), 4) AS uniqueness_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL AS correlations FROM observations
UNION ALL SELECT 'ingested_at' AS column_name, 5 AS position, 'timestamp_ntz' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE ingested_at IS NULL) / count(*), 2) AS null_percentage, (count(DISTINCT ingested_at) + max((ingested_at IS NULL)::INT)) AS unique_values, round((count(DISTINCT ingested_at) + max((ingested_at IS NULL)::INT)) / count(*), 4) AS uniqueness_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL AS correlations FROM observations
UNION ALL SELECT 'site' AS column_name, 6 AS position, 'string' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE site IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE site IS NULL) / count(*), 2) AS null_percentage, (count(DISTINCT site) + max((site IS NULL)::INT)) AS unique_values, round((count(DISTINCT site) + max((site IS NULL)::INT)) / count(*), 4) AS uniqueness_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL AS correlations FROM observations
UNION ALL SELECT 'region' AS column_name, 7 AS position, 'string' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE region IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE region IS NULL) / count(*), 2) AS null_percentage, (count(DISTINCT region) + max((region IS NULL)::INT)) AS unique_values, round((count(DISTINCT region) + max((region IS NULL)::INT)) / count(*), 4) AS uniqueness_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL AS correlations FROM observations
UNION ALL SELECT 'grade' AS column_name, 8 AS position, 'string' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE grade IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE grade IS NULL) / count(*), 2) AS null_percentage, (count(DISTINCT grade) + max((grade IS NULL)::INT)) AS unique_values, round((count(DISTINCT grade) + max((grade IS NULL)::INT)) / count(*), 4) AS uniqueness_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL AS correlations FROM observations
UNION ALL SELECT 'units' AS column_name, 9 AS position, 'int' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE units IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE units IS NULL) / count(*), 2) AS null_percentage, (count(DISTINCT units) + max((units IS NULL)::INT)) AS unique_values, round((count(DISTINCT units) + max((units IS NULL)::INT)) / count(*), 4) AS uniqueness_ratio, min((units)::DOUBLE), max((units)::DOUBLE), avg((units)::DOUBLE), stddev_samp((units)::DOUBLE), [{'other': 'obs_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (units)::DOUBLE IS NOT NULL AND (obs_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((units)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((units)::DOUBLE, (obs_id)::DOUBLE), 4) END FROM observations)}, {'other': 'dataset_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (units)::DOUBLE IS NOT NULL AND (dataset_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((units)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((units)::DOUBLE, (dataset_id)::DOUBLE), 4) END FROM observations)}, {'other': 'file_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (units)::DOUBLE IS NOT NULL AND (file_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((units)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((units)::DOUBLE, (file_id)::DOUBLE), 4) END FROM observations)}, {'other': 'x1', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (units)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((units)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((units)::DOUBLE, (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x2', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (units)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((units)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((units)::DOUBLE, (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x3', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (units)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((units)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((units)::DOUBLE, (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE), 4) END FROM observations)}, {'other': 'amount', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (units)::DOUBLE IS NOT NULL AND (amount)::DOUBLE IS NOT NULL) < 2 OR var_samp((units)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 OR var_samp((amount)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((units)::DOUBLE, (amount)::DOUBLE), 4) END FROM observations)}, {'other': 'y', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (units)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) < 2 OR var_samp((units)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((units)::DOUBLE, (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE), 4) END FROM observations)}] AS correlations FROM observations
UNION ALL SELECT 'x1' AS column_name, 10 AS position, 'double' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE (x1 IS NULL OR isnan(x1))) AS null_count, round(100.0 * count(*) FILTER (WHERE (x1 IS NULL OR isnan(x1))) / count(*), 2) AS null_percentage, (count(DISTINCT CASE WHEN isnan(x1) THEN NULL ELSE x1 END) + max(((x1 IS NULL OR isnan(x1)))::INT)) AS unique_values, round((count(DISTINCT CASE WHEN isnan(x1) THEN NULL ELSE x1 END) + max(((x1 IS NULL OR isnan(x1)))::INT)) / count(*), 4) AS uniqueness_ratio, min((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE), max((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE), avg((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE), stddev_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE), [{'other': 'obs_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL AND (obs_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE, (obs_id)::DOUBLE), 4) END FROM observations)}, {'other': 'dataset_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL AND (dataset_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE, (dataset_id)::DOUBLE), 4) END FROM observations)}, {'other': 'file_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL AND (file_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE, (file_id)::DOUBLE), 4) END FROM observations)}, {'other': 'units', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL AND (units)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 OR var_samp((units)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE, (units)::DOUBLE), 4) END FROM observations)}, {'other': 'x2', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE, (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x3', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE, (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE), 4) END FROM observations)}, {'other': 'amount', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL AND (amount)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 OR var_samp((amount)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE, (amount)::DOUBLE), 4) END FROM observations)}, {'other': 'y', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE, (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE), 4) END FROM observations)}] AS correlations FROM observations
UNION ALL SELECT 'x2' AS column_name, 11 AS position, 'double' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE (x2 IS NULL OR isnan(x2))) AS null_count, round(100.0 * count(*) FILTER (WHERE (x2 IS NULL OR isnan(x2))) / count(*), 2) AS null_percentage, (count(DISTINCT CASE WHEN isnan(x2) THEN NULL ELSE x2 END) + max(((x2 IS NULL OR isnan(x2)))::INT)) AS unique_values, round((count(DISTINCT CASE WHEN isnan(x2) THEN NULL ELSE x2 END) + max(((x2 IS NULL OR isnan(x2)))::INT)) / count(*), 4) AS uniqueness_ratio, min((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE), max((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE), avg((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE), stddev_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE), [{'other': 'obs_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL AND (obs_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE, (obs_id)::DOUBLE), 4) END FROM observations)}, {'other': 'dataset_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL AND (dataset_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE, (dataset_id)::DOUBLE), 4) END FROM observations)}, {'other': 'file_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL AND (file_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE, (file_id)::DOUBLE), 4) END FROM observations)}, {'other': 'units', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL AND (units)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 OR var_samp((units)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE, (units)::DOUBLE), 4) END FROM observations)}, {'other': 'x1', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE, (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x3', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE, (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE), 4) END FROM observations)}, {'other': 'amount', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL AND (amount)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 OR var_samp((amount)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE, (amount)::DOUBLE), 4) END FROM observations)}, {'other': 'y', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE, (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE), 4) END FROM observations)}] AS correlations FROM observations
UNION ALL SELECT 'x3' AS column_name, 12 AS position, 'double' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE (x3 IS NULL OR isnan(x3))) AS null_count, round(100.0 * count(*) FILTER (WHERE (x3 IS NULL OR isnan(x3))) / count(*), 2) AS null_percentage, (count(DISTINCT CASE WHEN isnan(x3) THEN NULL ELSE x3 END) + max(((x3 IS NULL OR isnan(x3)))::INT)) AS unique_values, round((count(DISTINCT CASE WHEN isnan(x3) THEN NULL ELSE x3 END) + max(((x3 IS NULL OR isnan(x3)))::INT)) / count(*), 4) AS uniqueness_ratio, min((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE), max((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE), avg((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE), stddev_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE), [{'other': 'obs_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL AND (obs_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE, (obs_id)::DOUBLE), 4) END FROM observations)}, {'other': 'dataset_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL AND (dataset_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE, (dataset_id)::DOUBLE), 4) END FROM observations)}, {'other': 'file_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL AND (file_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE, (file_id)::DOUBLE), 4) END FROM observations)}, {'other': 'units', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL AND (units)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 OR var_samp((units)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE, (units)::DOUBLE), 4) END FROM observations)}, {'other': 'x1', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE, (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x2', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE, (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE), 4) END FROM observations)}, {'other': 'amount', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL AND (amount)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 OR var_samp((amount)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE, (amount)::DOUBLE), 4) END FROM observations)}, {'other': 'y', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE, (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE), 4) END FROM observations)}] AS correlations FROM observations
UNION ALL SELECT 'amount' AS column_name, 13 AS position, 'decimal(12,2)' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE amount IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE amount IS NULL) / count(*), 2) AS null_percentage, (count(DISTINCT amount) + max((amount IS NULL)::INT)) AS unique_values, round((count(DISTINCT amount) + max((amount IS NULL)::INT)) / count(*), 4) AS uniqueness_ratio, min((amount)::DOUBLE), max((amount)::DOUBLE), sum(amount)::DOUBLE / nullif(count(amount), 0), stddev_samp((amount)::DOUBLE), [{'other': 'obs_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (amount)::DOUBLE IS NOT NULL AND (obs_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((amount)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((amount)::DOUBLE, (obs_id)::DOUBLE), 4) END FROM observations)}, {'other': 'dataset_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (amount)::DOUBLE IS NOT NULL AND (dataset_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((amount)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((amount)::DOUBLE, (dataset_id)::DOUBLE), 4) END FROM observations)}, {'other': 'file_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (amount)::DOUBLE IS NOT NULL AND (file_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((amount)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((amount)::DOUBLE, (file_id)::DOUBLE), 4) END FROM observations)}, {'other': 'units', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (amount)::DOUBLE IS NOT NULL AND (units)::DOUBLE IS NOT NULL) < 2 OR var_samp((amount)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 OR var_samp((units)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((amount)::DOUBLE, (units)::DOUBLE), 4) END FROM observations)}, {'other': 'x1', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (amount)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((amount)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((amount)::DOUBLE, (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x2', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (amount)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((amount)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((amount)::DOUBLE, (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x3', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (amount)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((amount)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((amount)::DOUBLE, (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE), 4) END FROM observations)}, {'other': 'y', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (amount)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) < 2 OR var_samp((amount)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((amount)::DOUBLE, (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE), 4) END FROM observations)}] AS correlations FROM observations
UNION ALL SELECT 'flagged' AS column_name, 14 AS position, 'boolean' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE flagged IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE flagged IS NULL) / count(*), 2) AS null_percentage, (count(DISTINCT flagged) + max((flagged IS NULL)::INT)) AS unique_values, round((count(DISTINCT flagged) + max((flagged IS NULL)::INT)) / count(*), 4) AS uniqueness_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL AS correlations FROM observations
UNION ALL SELECT 'y' AS column_name, 15 AS position, 'double' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE (y IS NULL OR isnan(y))) AS null_count, round(100.0 * count(*) FILTER (WHERE (y IS NULL OR isnan(y))) / count(*), 2) AS null_percentage, (count(DISTINCT CASE WHEN isnan(y) THEN NULL ELSE y END) + max(((y IS NULL OR isnan(y)))::INT)) AS unique_values, round((count(DISTINCT CASE WHEN isnan(y) THEN NULL ELSE y END) + max(((y IS NULL OR isnan(y)))::INT)) / count(*), 4) AS uniqueness_ratio, min((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE), max((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE), avg((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE), stddev_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE), [{'other': 'obs_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL AND (obs_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (obs_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((obs_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE, (obs_id)::DOUBLE), 4) END FROM observations)}, {'other': 'dataset_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL AND (dataset_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (dataset_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((dataset_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE, (dataset_id)::DOUBLE), 4) END FROM observations)}, {'other': 'file_id', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL AND (file_id)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (file_id)::DOUBLE IS NOT NULL) = 0 OR var_samp((file_id)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE, (file_id)::DOUBLE), 4) END FROM observations)}, {'other': 'units', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL AND (units)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (units)::DOUBLE IS NOT NULL) = 0 OR var_samp((units)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE, (units)::DOUBLE), 4) END FROM observations)}, {'other': 'x1', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE, (CASE WHEN isnan(x1) THEN NULL ELSE x1 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x2', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE, (CASE WHEN isnan(x2) THEN NULL ELSE x2 END)::DOUBLE), 4) END FROM observations)}, {'other': 'x3', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL AND (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE IS NOT NULL) = 0 OR var_samp((CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE, (CASE WHEN isnan(x3) THEN NULL ELSE x3 END)::DOUBLE), 4) END FROM observations)}, {'other': 'amount', 'corr': (SELECT CASE WHEN count(*) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL AND (amount)::DOUBLE IS NOT NULL) < 2 OR var_samp((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE) FILTER (WHERE (amount)::DOUBLE IS NOT NULL) = 0 OR var_samp((amount)::DOUBLE) FILTER (WHERE (CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE IS NOT NULL) = 0 THEN NULL ELSE round(corr((CASE WHEN isnan(y) THEN NULL ELSE y END)::DOUBLE, (amount)::DOUBLE), 4) END FROM observations)}] AS correlations FROM observations
UNION ALL SELECT 'note' AS column_name, 16 AS position, 'string' AS dtype, count(*) AS num_rows, count(*) FILTER (WHERE note IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE note IS NULL) / count(*), 2) AS null_percentage, (count(DISTINCT note) + max((note IS NULL)::INT)) AS unique_values, round((count(DISTINCT note) + max((note IS NULL)::INT)) / count(*), 4) AS uniqueness_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL AS correlations FROM observations
) AS p(column_name, position, dtype, num_rows, null_count, null_percentage, unique_values, uniqueness_ratio, s1, s2, s3, s4, correlations)
