-- key: col_a, col_b
-- Pearson correlation of every pair of numeric columns of observations over rows where both are present.
SELECT 'obs_id' AS col_a, 'dataset_id' AS col_b, 'obs_id_vs_dataset_id' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT obs_id::DOUBLE AS va, dataset_id::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'obs_id' AS col_a, 'file_id' AS col_b, 'obs_id_vs_file_id' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT obs_id::DOUBLE AS va, file_id::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'obs_id' AS col_a, 'units' AS col_b, 'obs_id_vs_units' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT obs_id::DOUBLE AS va, units::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'obs_id' AS col_a, 'x1' AS col_b, 'obs_id_vs_x1' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT obs_id::DOUBLE AS va, CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS vb FROM observations)
UNION ALL SELECT 'obs_id' AS col_a, 'x2' AS col_b, 'obs_id_vs_x2' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT obs_id::DOUBLE AS va, CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS vb FROM observations)
UNION ALL SELECT 'obs_id' AS col_a, 'x3' AS col_b, 'obs_id_vs_x3' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT obs_id::DOUBLE AS va, CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS vb FROM observations)
UNION ALL SELECT 'obs_id' AS col_a, 'amount' AS col_b, 'obs_id_vs_amount' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT obs_id::DOUBLE AS va, amount::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'obs_id' AS col_a, 'y' AS col_b, 'obs_id_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT obs_id::DOUBLE AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations)
UNION ALL SELECT 'dataset_id' AS col_a, 'file_id' AS col_b, 'dataset_id_vs_file_id' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id::DOUBLE AS va, file_id::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'dataset_id' AS col_a, 'units' AS col_b, 'dataset_id_vs_units' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id::DOUBLE AS va, units::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'dataset_id' AS col_a, 'x1' AS col_b, 'dataset_id_vs_x1' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id::DOUBLE AS va, CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS vb FROM observations)
UNION ALL SELECT 'dataset_id' AS col_a, 'x2' AS col_b, 'dataset_id_vs_x2' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id::DOUBLE AS va, CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS vb FROM observations)
UNION ALL SELECT 'dataset_id' AS col_a, 'x3' AS col_b, 'dataset_id_vs_x3' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id::DOUBLE AS va, CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS vb FROM observations)
UNION ALL SELECT 'dataset_id' AS col_a, 'amount' AS col_b, 'dataset_id_vs_amount' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id::DOUBLE AS va, amount::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'dataset_id' AS col_a, 'y' AS col_b, 'dataset_id_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id::DOUBLE AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations)
UNION ALL SELECT 'file_id' AS col_a, 'units' AS col_b, 'file_id_vs_units' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT file_id::DOUBLE AS va, units::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'file_id' AS col_a, 'x1' AS col_b, 'file_id_vs_x1' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT file_id::DOUBLE AS va, CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS vb FROM observations)
UNION ALL SELECT 'file_id' AS col_a, 'x2' AS col_b, 'file_id_vs_x2' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT file_id::DOUBLE AS va, CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS vb FROM observations)
UNION ALL SELECT 'file_id' AS col_a, 'x3' AS col_b, 'file_id_vs_x3' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT file_id::DOUBLE AS va, CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS vb FROM observations)
UNION ALL SELECT 'file_id' AS col_a, 'amount' AS col_b, 'file_id_vs_amount' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT file_id::DOUBLE AS va, amount::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'file_id' AS col_a, 'y' AS col_b, 'file_id_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT file_id::DOUBLE AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations)
UNION ALL SELECT 'units' AS col_a, 'x1' AS col_b, 'units_vs_x1' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT units::DOUBLE AS va, CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS vb FROM observations)
UNION ALL SELECT 'units' AS col_a, 'x2' AS col_b, 'units_vs_x2' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT units::DOUBLE AS va, CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS vb FROM observations)
UNION ALL SELECT 'units' AS col_a, 'x3' AS col_b, 'units_vs_x3' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT units::DOUBLE AS va, CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS vb FROM observations)
UNION ALL SELECT 'units' AS col_a, 'amount' AS col_b, 'units_vs_amount' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT units::DOUBLE AS va, amount::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'units' AS col_a, 'y' AS col_b, 'units_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT units::DOUBLE AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations)
UNION ALL SELECT 'x1' AS col_a, 'x2' AS col_b, 'x1_vs_x2' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS va, CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS vb FROM observations)
UNION ALL SELECT 'x1' AS col_a, 'x3' AS col_b, 'x1_vs_x3' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS va, CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS vb FROM observations)
UNION ALL SELECT 'x1' AS col_a, 'amount' AS col_b, 'x1_vs_amount' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS va, amount::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'x1' AS col_a, 'y' AS col_b, 'x1_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations)
UNION ALL SELECT 'x2' AS col_a, 'x3' AS col_b, 'x2_vs_x3' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS va, CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS vb FROM observations)
UNION ALL SELECT 'x2' AS col_a, 'amount' AS col_b, 'x2_vs_amount' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS va, amount::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'x2' AS col_a, 'y' AS col_b, 'x2_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations)
UNION ALL SELECT 'x3' AS col_a, 'amount' AS col_b, 'x3_vs_amount' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS va, amount::DOUBLE AS vb FROM observations)
UNION ALL SELECT 'x3' AS col_a, 'y' AS col_b, 'x3_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations)
UNION ALL SELECT 'amount' AS col_a, 'y' AS col_b, 'amount_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT amount::DOUBLE AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations)
