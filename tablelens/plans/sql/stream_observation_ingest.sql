-- key: obs_id
-- The ingested table: one row per distinct obs_id with every column unchanged.
SELECT DISTINCT ON (obs_id) obs_id, dataset_id, file_id, observed_on, ingested_at, site, region, grade, units, x1, x2, x3,
       amount, flagged, y, note
FROM observations
