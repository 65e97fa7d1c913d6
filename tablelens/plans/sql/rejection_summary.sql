-- key: reason, extension
-- Rejected uploads per reason and extension.
WITH f AS (SELECT DISTINCT * FROM upload_files WHERE folder = 'uploads'),
a AS (SELECT *, CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) END AS extension FROM f),
adm AS (SELECT *, coalesce(extension IN ('csv', 'json', 'txt', 'pdf', 'xlsx', 'xls'), false) AS ext_ok,
               coalesce(size_bytes <= 524288000, false) AS size_ok FROM a),
d AS (SELECT *, ext_ok AND size_ok AS accepted,
             CASE WHEN NOT ext_ok THEN 'unsupported_extension' WHEN NOT size_ok THEN 'too_large' END AS reason FROM adm)
SELECT reason, extension, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes) AS largest_bytes
FROM d WHERE NOT accepted GROUP BY 1, 2
