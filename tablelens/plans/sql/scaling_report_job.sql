-- key: job_id
-- Per-test report: model, suite, input file, summary figures (null without a valid run) and verdict.
WITH r AS (SELECT DISTINCT * FROM perf_runs),
t AS (SELECT *, CASE WHEN data_load_time IS NULL THEN ml_execution_time ELSE ml_execution_time + data_load_time END AS time FROM r),
v AS (SELECT *, error IS NULL AND time IS NOT NULL AS valid FROM t),
b AS (SELECT *, first_value(time) OVER (PARTITION BY job_id ORDER BY run_order) AS baseline_time FROM v WHERE valid),
m AS (SELECT *, round(baseline_time / nullif(time, 0), 3) AS speedup,
             CASE WHEN num_cores <= 0 THEN 0.0 ELSE round(100.0 * (baseline_time / nullif(time, 0)) / num_cores, 2) END AS efficiency FROM b),
tested AS (SELECT job_id, count(*) AS runs_tested, count(*) FILTER (WHERE valid) AS runs_valid FROM v GROUP BY 1),
best AS (SELECT job_id, min(baseline_time) AS baseline_time, max(speedup) AS best_speedup, avg(speedup) AS mean_speedup FROM m GROUP BY 1),
s AS (SELECT *, speedup < lag(speedup) OVER (PARTITION BY job_id ORDER BY num_cores, run_order) AS fell FROM m WHERE speedup IS NOT NULL),
j AS (SELECT job_id, count(*) AS valid_runs, bool_or(coalesce(fell, false)) AS any_fall,
             arg_min(speedup, (num_cores, run_order)) AS first_s, arg_max(speedup, (num_cores, run_order)) AS last_s FROM s GROUP BY 1),
info AS (SELECT job_id, arg_min(model, run_order) AS model, arg_min(suite, run_order) AS suite,
                arg_min(input_file_id, run_order) AS input_file_id FROM v GROUP BY 1)
SELECT info.job_id, model, suite, input_file_id,
       CASE WHEN best.job_id IS NOT NULL THEN runs_tested END AS runs_tested,
       CASE WHEN best.job_id IS NOT NULL THEN runs_valid END AS runs_valid,
       baseline_time, best_speedup, mean_speedup,
       CASE WHEN coalesce(valid_runs, 0) < 2 THEN 'insufficient' WHEN any_fall THEN 'poor'
            WHEN last_s / nullif(first_s, 0) > 2.5 THEN 'excellent' WHEN last_s / nullif(first_s, 0) > 1.5 THEN 'good'
            ELSE 'moderate' END AS verdict
FROM info LEFT JOIN tested USING (job_id) LEFT JOIN best USING (job_id) LEFT JOIN j USING (job_id)
