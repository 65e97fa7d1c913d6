-- key: file_id
WITH stored AS (
  SELECT file_id FROM upload_lines UNION SELECT file_id FROM upload_json UNION SELECT file_id FROM upload_blobs
), ids AS (
  SELECT file_id FROM upload_files UNION SELECT file_id FROM stored UNION SELECT file_id FROM datasets
  UNION SELECT file_id FROM observations UNION SELECT input_file_id FROM perf_runs
)
SELECT i.file_id, f.file_name, f.folder, i.file_id IN (SELECT file_id FROM stored WHERE file_id IS NOT NULL) AS stored,
  coalesce(d.n, 0) AS datasets, coalesce(o.n, 0) AS observations, coalesce(t.n, 0) AS tests
FROM ids i
LEFT JOIN (SELECT file_id, any_value(file_name) AS file_name, any_value(folder) AS folder FROM upload_files GROUP BY 1) f USING (file_id)
LEFT JOIN (SELECT file_id, count(DISTINCT dataset_id) AS n FROM datasets GROUP BY 1) d USING (file_id)
LEFT JOIN (SELECT file_id, count(DISTINCT obs_id) AS n FROM observations GROUP BY 1) o USING (file_id)
LEFT JOIN (SELECT input_file_id AS file_id, count(DISTINCT job_id) AS n FROM perf_runs GROUP BY 1) t USING (file_id)
WHERE i.file_id IS NOT NULL
