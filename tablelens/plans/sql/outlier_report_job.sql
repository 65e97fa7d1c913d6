-- key: dataset_id, column_name
WITH once AS (
  SELECT obs_id, any_value(dataset_id) AS dataset_id, any_value(units)::DOUBLE AS units, any_value(x1) AS x1, any_value(x2) AS x2,
    any_value(x3) AS x3, any_value(amount)::DOUBLE AS amount, any_value(y) AS y
  FROM observations GROUP BY obs_id
), cells AS (
  SELECT dataset_id, column_name, CASE WHEN isfinite(v) THEN v END AS v
  FROM (SELECT dataset_id, unnest(['units', 'x1', 'x2', 'x3', 'amount', 'y']) AS column_name, unnest([units, x1, x2, x3, amount, y]) AS v
        FROM once)
), q AS (
  SELECT dataset_id, column_name, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM cells GROUP BY ALL
)
SELECT dataset_id, column_name, n AS count, q1, median, q3,
  (SELECT count(*) FROM cells c WHERE c.dataset_id = q.dataset_id AND c.column_name = q.column_name
    AND (v < q1 - 1.5 * (q3 - q1) - 0.000001 OR v > q3 + 1.5 * (q3 - q1) + 0.000001)) AS outliers
FROM q
