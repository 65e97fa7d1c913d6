-- key: job_id
-- The interactive view of the ui suite: model time only, verdict from last / first speedup in run order (6 and 4).
WITH r AS (SELECT DISTINCT * FROM perf_runs WHERE suite = 'ui'),
v AS (SELECT *, ml_execution_time AS time FROM r WHERE error IS NULL AND ml_execution_time IS NOT NULL),
b AS (SELECT *, first_value(time) OVER (PARTITION BY job_id ORDER BY run_order) AS baseline_time FROM v),
m AS (SELECT *, round(baseline_time / nullif(time, 0), 3) AS speedup,
             CASE WHEN num_cores <= 0 THEN 0.0 ELSE round(100.0 * (baseline_time / nullif(time, 0)) / num_cores, 2) END AS efficiency FROM b),
j AS (SELECT job_id, count(*) AS runs_valid, avg(speedup) AS avg_speedup, max(efficiency) AS peak_efficiency,
             arg_max(speedup, run_order) / nullif(arg_min(speedup, run_order), 0) AS ratio FROM m GROUP BY 1)
SELECT job_id, runs_valid, avg_speedup, peak_efficiency,
       CASE WHEN ratio > 6 THEN 'excellent' WHEN ratio > 4 THEN 'good' ELSE 'moderate' END AS verdict
FROM j
