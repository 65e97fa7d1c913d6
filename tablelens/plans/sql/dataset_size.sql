-- Rows, columns and cells of observations.
SELECT count(*) AS num_rows, 16 AS num_columns, count(*) * 16 AS total_cells FROM observations
