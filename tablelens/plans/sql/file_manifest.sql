-- key: file_id
-- The uploads folder newest first with size labels.
WITH f AS (SELECT DISTINCT file_id, file_name, path, size_bytes, modified_at FROM upload_files WHERE folder = 'uploads')
SELECT file_id, file_name, path, size_bytes, modified_at, CASE WHEN size_bytes < 1024 THEN printf('%.2f B', round(size_bytes::DOUBLE, 2)) WHEN size_bytes < 1048576 THEN printf('%.2f KB', round(size_bytes / 1024.0, 2)) WHEN size_bytes < 1073741824 THEN printf('%.2f MB', round(size_bytes / 1048576.0, 2)) WHEN size_bytes < 1099511627776 THEN printf('%.2f GB', round(size_bytes / 1073741824.0, 2)) ELSE printf('%.2f TB', round(size_bytes / 1099511627776.0, 2)) END AS size_label,
       row_number() OVER (ORDER BY modified_at DESC, file_id) AS rank
FROM f
