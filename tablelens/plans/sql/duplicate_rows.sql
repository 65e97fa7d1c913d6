-- key: dataset_id
-- Datasets with observations loaded more than once.
WITH per_id AS (SELECT dataset_id, obs_id, count(*) AS n FROM observations GROUP BY 1, 2)
SELECT dataset_id, sum(n)::BIGINT AS rows, count(*) AS distinct_ids, count(*) FILTER (WHERE n > 1) AS repeated_ids,
       (sum(n) - count(*))::BIGINT AS extra_rows
FROM per_id GROUP BY 1 HAVING count(*) FILTER (WHERE n > 1) > 0
