-- key: column_name
-- Role of each column of observations and the first three numeric columns other than the label y.
WITH c AS (
  SELECT column_name, ordinal_position::INT AS position, CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'DOUBLE' THEN 'double'
         WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BOOLEAN' THEN 'boolean' WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
         WHEN data_type LIKE 'DECIMAL%' THEN lower(replace(data_type, ' ', '')) ELSE lower(data_type) END AS dtype,
         CASE WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE') OR data_type LIKE 'DECIMAL%' THEN 'numeric'
              WHEN data_type = 'VARCHAR' THEN 'string' ELSE 'other' END AS role
  FROM information_schema.columns WHERE table_name = 'observations'
), n AS (
  SELECT column_name, row_number() OVER (ORDER BY position) AS k FROM c WHERE role = 'numeric' AND column_name <> 'y'
)
SELECT c.column_name, position, dtype, role, coalesce(n.k <= 3, false) AS default_feature FROM c LEFT JOIN n USING (column_name)
