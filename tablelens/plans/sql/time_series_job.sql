-- key: year, month, day
-- The default monthly rollup of amount with every period column and the number of periods on each row.
WITH d AS (SELECT CASE WHEN regexp_matches(trim(observed_on), '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN try_strptime(substr(trim(observed_on), 1, 10), '%Y-%m-%d')::DATE END AS date, amount FROM observations),
g AS (SELECT year(date)::INT AS year, month(date)::INT AS month, coalesce(sum(amount), 0)::DECIMAL(22,2) AS total,
             coalesce(sum(amount), 0)::DOUBLE / nullif(count(amount), 0) AS average, count(amount) AS count FROM d GROUP BY 1, 2)
SELECT 'monthly' AS period, year, month, NULL::INT AS day, total, average, count, count(*) OVER () AS num_periods FROM g
