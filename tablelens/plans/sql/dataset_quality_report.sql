-- key: dataset_id
-- One quality row per dataset of observations.
WITH d AS (
  SELECT dataset_id, obs_id, CASE WHEN regexp_matches(trim(observed_on), '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN try_strptime(substr(trim(observed_on), 1, 10), '%Y-%m-%d')::DATE END AS date, ingested_at,
         (units IS NULL)::INT + (x1 IS NULL OR isnan(x1))::INT + (x2 IS NULL OR isnan(x2))::INT
         + (x3 IS NULL OR isnan(x3))::INT + (amount IS NULL)::INT + (y IS NULL OR isnan(y))::INT AS missing
  FROM observations
), q AS (
  SELECT dataset_id, count(*) AS rows, count(DISTINCT obs_id) AS distinct_ids,
         count(*) FILTER (WHERE date IS NULL) AS bad, sum(missing) AS missing,
         count(*) FILTER (WHERE date IS NOT NULL AND date_diff('day', date, ingested_at::DATE) >= 30) AS late,
         count(*) FILTER (WHERE date IS NOT NULL) AS dated
  FROM d GROUP BY 1
)
SELECT q.dataset_id, ds.title, rows, distinct_ids, bad / rows AS bad_date_share, missing / (6 * rows) AS missing_share,
       late / nullif(dated, 0) AS late_share
FROM q LEFT JOIN datasets ds USING (dataset_id)
