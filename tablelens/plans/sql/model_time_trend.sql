-- key: model, num_cores, month
-- Valid run times per model, cores and month of the start time.
WITH r AS (SELECT DISTINCT * FROM perf_runs),
t AS (SELECT *, CASE WHEN data_load_time IS NULL THEN ml_execution_time ELSE ml_execution_time + data_load_time END AS time FROM r),
v AS (SELECT *, error IS NULL AND time IS NOT NULL AS valid FROM t),
b AS (SELECT *, first_value(time) OVER (PARTITION BY job_id ORDER BY run_order) AS baseline_time FROM v WHERE valid),
m AS (SELECT *, round(baseline_time / nullif(time, 0), 3) AS speedup,
             CASE WHEN num_cores <= 0 THEN 0.0 ELSE round(100.0 * (baseline_time / nullif(time, 0)) / num_cores, 2) END AS efficiency FROM b)
SELECT model, num_cores, date_trunc('month', started_at)::DATE AS month, count(*) AS runs, avg(time) AS mean_time,
       min(time) AS min_time, max(time) AS max_time
FROM v WHERE valid GROUP BY 1, 2, 3
