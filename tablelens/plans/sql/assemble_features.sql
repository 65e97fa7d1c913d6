-- The numeric features of each usable observation, in order, as doubles.
SELECT obs_id, [x1, x2, x3, units::DOUBLE] AS features FROM observations
WHERE x1 IS NOT NULL AND NOT isnan(x1) AND x2 IS NOT NULL AND NOT isnan(x2)
  AND x3 IS NOT NULL AND NOT isnan(x3) AND units IS NOT NULL
