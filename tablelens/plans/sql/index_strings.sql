-- key: column_name, value
-- Index of each distinct value of site, region and grade: most frequent first, ties by value; null gets the next index.
WITH cells AS (
  SELECT 'site' AS column_name, site AS value FROM observations
  UNION ALL SELECT 'region', region FROM observations
  UNION ALL SELECT 'grade', grade FROM observations
), counted AS (SELECT column_name, value, count(*) AS count FROM cells GROUP BY 1, 2),
ranked AS (
  SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1)::INT AS index, count
  FROM counted WHERE value IS NOT NULL
), nulls AS (
  SELECT c.column_name, NULL AS value, (SELECT count(*) FROM counted d WHERE d.column_name = c.column_name AND d.value IS NOT NULL)::INT AS index, c.count
  FROM counted c WHERE c.value IS NULL
)
SELECT * FROM ranked UNION ALL SELECT * FROM nulls
