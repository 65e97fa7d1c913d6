-- key: dataset_id
-- Every registered dataset with its source file name, rows, distinct ids and observation date range.
WITH files AS (SELECT DISTINCT file_id, file_name FROM upload_files),
o AS (SELECT dataset_id, count(*) AS rows, count(DISTINCT obs_id) AS ids, min(CASE WHEN regexp_matches(trim(observed_on), '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN try_strptime(substr(trim(observed_on), 1, 10), '%Y-%m-%d')::DATE END) AS first_date, max(CASE WHEN regexp_matches(trim(observed_on), '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN try_strptime(substr(trim(observed_on), 1, 10), '%Y-%m-%d')::DATE END) AS last_date
      FROM observations GROUP BY 1),
t AS (SELECT dataset_id, count(*) AS rows, count(DISTINCT txn_id) AS ids FROM transactions GROUP BY 1)
SELECT d.dataset_id, d.title, d.kind, f.file_name, (coalesce(o.rows, 0) + coalesce(t.rows, 0))::BIGINT AS rows,
       (coalesce(o.ids, 0) + coalesce(t.ids, 0))::BIGINT AS distinct_rows, o.first_date, o.last_date
FROM datasets d LEFT JOIN files f ON f.file_id = d.file_id LEFT JOIN o USING (dataset_id) LEFT JOIN t USING (dataset_id)
