-- key: dtype
-- Columns of observations per type name as Spark reads them.
SELECT CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'DOUBLE' THEN 'double'
         WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BOOLEAN' THEN 'boolean' WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
         WHEN data_type LIKE 'DECIMAL%' THEN lower(replace(data_type, ' ', '')) ELSE lower(data_type) END AS dtype, count(*)::INT AS num_columns
FROM information_schema.columns WHERE table_name = 'observations' GROUP BY 1
