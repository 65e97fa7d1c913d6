-- key: year, month
-- Rows, late rows (30 or more whole days after the date's midnight) and the largest lag per month of the date.
WITH d AS (SELECT CASE WHEN regexp_matches(trim(observed_on), '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN try_strptime(substr(trim(observed_on), 1, 10), '%Y-%m-%d')::DATE END AS date, ingested_at FROM observations),
l AS (SELECT year(date)::INT AS year, month(date)::INT AS month, date_diff('day', date, ingested_at::DATE) AS lag_days FROM d WHERE date IS NOT NULL)
SELECT year, month, count(*) AS rows, count(*) FILTER (WHERE lag_days >= 30) AS late_rows,
       count(*) FILTER (WHERE lag_days >= 30) / count(*) AS late_share, max(lag_days)::INT AS max_lag_days
FROM l GROUP BY 1, 2
