-- key: config_name
-- Runs, failures, failure share, mean speedup and mean efficiency per configuration.
WITH r AS (SELECT DISTINCT * FROM perf_runs),
t AS (SELECT *, CASE WHEN data_load_time IS NULL THEN ml_execution_time ELSE ml_execution_time + data_load_time END AS time FROM r),
v AS (SELECT *, error IS NULL AND time IS NOT NULL AS valid FROM t),
b AS (SELECT *, first_value(time) OVER (PARTITION BY job_id ORDER BY run_order) AS baseline_time FROM v WHERE valid),
m AS (SELECT *, round(baseline_time / nullif(time, 0), 3) AS speedup,
             CASE WHEN num_cores <= 0 THEN 0.0 ELSE round(100.0 * (baseline_time / nullif(time, 0)) / num_cores, 2) END AS efficiency FROM b),
counts AS (SELECT configuration AS config_name, count(*) AS runs, count(*) FILTER (WHERE NOT valid) AS failed FROM v GROUP BY 1),
means AS (SELECT configuration AS config_name, avg(speedup) AS mean_speedup, avg(efficiency) AS mean_efficiency
          FROM m WHERE speedup IS NOT NULL GROUP BY 1)
SELECT c.config_name, c.suite, c.num_cores, coalesce(runs, 0) AS runs, coalesce(failed, 0) AS failed,
       failed / nullif(runs, 0) AS failure_share, mean_speedup, mean_efficiency
FROM cluster_configs c LEFT JOIN counts USING (config_name) LEFT JOIN means USING (config_name)
