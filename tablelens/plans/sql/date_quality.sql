-- key: dataset_id
-- Missing and unparsable observation dates per dataset.
WITH d AS (SELECT dataset_id, observed_on, CASE WHEN regexp_matches(trim(observed_on), '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN try_strptime(substr(trim(observed_on), 1, 10), '%Y-%m-%d')::DATE END AS date FROM observations)
SELECT dataset_id, count(*) AS rows, count(*) FILTER (WHERE observed_on IS NULL) AS null_text,
       count(*) FILTER (WHERE observed_on IS NOT NULL AND date IS NULL) AS unparsed,
       count(*) FILTER (WHERE date IS NOT NULL AND length(trim(observed_on)) > 10) AS with_time,
       count(*) FILTER (WHERE date IS NULL) / count(*) AS bad_share
FROM d GROUP BY 1
