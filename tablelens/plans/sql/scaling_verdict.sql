-- key: job_id
-- Verdict per test from speedups ordered by cores: insufficient, poor, or by last / first above 2.5 and 1.5.
WITH r AS (SELECT DISTINCT * FROM perf_runs),
t AS (SELECT *, CASE WHEN data_load_time IS NULL THEN ml_execution_time ELSE ml_execution_time + data_load_time END AS time FROM r),
v AS (SELECT *, error IS NULL AND time IS NOT NULL AS valid FROM t),
b AS (SELECT *, first_value(time) OVER (PARTITION BY job_id ORDER BY run_order) AS baseline_time FROM v WHERE valid),
m AS (SELECT *, round(baseline_time / nullif(time, 0), 3) AS speedup,
             CASE WHEN num_cores <= 0 THEN 0.0 ELSE round(100.0 * (baseline_time / nullif(time, 0)) / num_cores, 2) END AS efficiency FROM b),
s AS (SELECT *, speedup < lag(speedup) OVER (PARTITION BY job_id ORDER BY num_cores, run_order) AS fell FROM m WHERE speedup IS NOT NULL),
j AS (SELECT job_id, count(*) AS valid_runs, bool_or(coalesce(fell, false)) AS any_fall,
             arg_min(speedup, (num_cores, run_order)) AS first_s, arg_max(speedup, (num_cores, run_order)) AS last_s
      FROM s GROUP BY 1),
jobs AS (SELECT DISTINCT job_id FROM perf_runs),
o AS (SELECT jobs.job_id, coalesce(valid_runs, 0) AS valid_runs, any_fall,
             CASE WHEN valid_runs >= 2 AND NOT any_fall THEN last_s / nullif(first_s, 0) END AS ratio
      FROM jobs LEFT JOIN j USING (job_id))
SELECT job_id, valid_runs, ratio,
       CASE WHEN valid_runs < 2 THEN 'insufficient' WHEN any_fall THEN 'poor' WHEN ratio > 2.5 THEN 'excellent'
            WHEN ratio > 1.5 THEN 'good' ELSE 'moderate' END AS verdict
FROM o
