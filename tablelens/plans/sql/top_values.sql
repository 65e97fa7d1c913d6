-- key: column_name, rank
-- The ten most frequent values of each text column of observations; null is its own group, last on ties.
WITH cells AS (
  SELECT 'observed_on' AS column_name, observed_on AS value FROM observations
  UNION ALL SELECT 'site', site FROM observations
  UNION ALL SELECT 'region', region FROM observations
  UNION ALL SELECT 'grade', grade FROM observations
  UNION ALL SELECT 'note', note FROM observations
), counted AS (
  SELECT column_name, value, count(*) AS count FROM cells GROUP BY column_name, value
), ranked AS (
  SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS rank, value, count
  FROM counted
)
SELECT column_name, rank, value, count FROM ranked WHERE rank <= 10
