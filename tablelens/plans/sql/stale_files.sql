-- key: file_id
-- Files in both folders modified before 2025-01-01 minus 7 days, with their age in whole days.
WITH f AS (SELECT DISTINCT file_id, folder, path, modified_at FROM upload_files)
SELECT file_id, folder, path, modified_at,
       ((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(modified_at)) // 86400000000)::INT AS age_days
FROM f WHERE modified_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 7 DAY
