-- key: job_id
-- Per-test summary: runs, baseline, best speedup and efficiency with configurations (earlier run on ties), mean speedup.
WITH r AS (SELECT DISTINCT * FROM perf_runs),
t AS (SELECT *, CASE WHEN data_load_time IS NULL THEN ml_execution_time ELSE ml_execution_time + data_load_time END AS time FROM r),
v AS (SELECT *, error IS NULL AND time IS NOT NULL AS valid FROM t),
b AS (SELECT *, first_value(time) OVER (PARTITION BY job_id ORDER BY run_order) AS baseline_time FROM v WHERE valid),
m AS (SELECT *, round(baseline_time / nullif(time, 0), 3) AS speedup,
             CASE WHEN num_cores <= 0 THEN 0.0 ELSE round(100.0 * (baseline_time / nullif(time, 0)) / num_cores, 2) END AS efficiency FROM b),
tested AS (SELECT job_id, count(*) AS runs_tested, count(*) FILTER (WHERE valid) AS runs_valid FROM v GROUP BY 1),
best AS (
  SELECT job_id, min(baseline_time) AS baseline_time, max(speedup) AS best_speedup,
         arg_max(configuration, (speedup IS NOT NULL, speedup, -run_order)) AS best_speedup_config,
         max(efficiency) AS best_efficiency,
         arg_max(configuration, (efficiency IS NOT NULL, efficiency, -run_order)) AS best_efficiency_config,
         avg(speedup) AS mean_speedup
  FROM m GROUP BY 1)
SELECT job_id, runs_tested, runs_valid, baseline_time, best_speedup, best_speedup_config, best_efficiency,
       best_efficiency_config, mean_speedup
FROM tested JOIN best USING (job_id)
