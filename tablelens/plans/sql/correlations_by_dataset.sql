-- key: dataset_id, col_a, col_b
-- Pearson correlation of every pair of measure columns within each dataset, over rows where both are present.
SELECT dataset_id, 'units' AS col_a, 'x1' AS col_b, 'units_vs_x1' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, units::DOUBLE AS va, CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'units' AS col_a, 'x2' AS col_b, 'units_vs_x2' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, units::DOUBLE AS va, CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'units' AS col_a, 'x3' AS col_b, 'units_vs_x3' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, units::DOUBLE AS va, CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'units' AS col_a, 'amount' AS col_b, 'units_vs_amount' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, units::DOUBLE AS va, amount::DOUBLE AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'units' AS col_a, 'y' AS col_b, 'units_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, units::DOUBLE AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'x1' AS col_a, 'x2' AS col_b, 'x1_vs_x2' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS va, CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'x1' AS col_a, 'x3' AS col_b, 'x1_vs_x3' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS va, CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'x1' AS col_a, 'amount' AS col_b, 'x1_vs_amount' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS va, amount::DOUBLE AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'x1' AS col_a, 'y' AS col_b, 'x1_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, CASE WHEN isnan(x1) THEN NULL ELSE x1 END AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'x2' AS col_a, 'x3' AS col_b, 'x2_vs_x3' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS va, CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'x2' AS col_a, 'amount' AS col_b, 'x2_vs_amount' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS va, amount::DOUBLE AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'x2' AS col_a, 'y' AS col_b, 'x2_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, CASE WHEN isnan(x2) THEN NULL ELSE x2 END AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'x3' AS col_a, 'amount' AS col_b, 'x3_vs_amount' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS va, amount::DOUBLE AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'x3' AS col_a, 'y' AS col_b, 'x3_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, CASE WHEN isnan(x3) THEN NULL ELSE x3 END AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations) GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'amount' AS col_a, 'y' AS col_b, 'amount_vs_y' AS pair, CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) < 2 OR var_samp(va) FILTER (WHERE vb IS NOT NULL) = 0 OR var_samp(vb) FILTER (WHERE va IS NOT NULL) = 0 THEN NULL ELSE round(corr(va, vb), 4) END AS corr FROM (SELECT dataset_id, amount::DOUBLE AS va, CASE WHEN isnan(y) THEN NULL ELSE y END AS vb FROM observations) GROUP BY dataset_id
