-- key: txn_id
-- One clean basket per distinct transaction.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
raw AS (SELECT txn_id, dataset_id, CASE WHEN items IS NOT NULL THEN items ELSE string_split(items_csv, ',') END AS r FROM t),
c AS (SELECT txn_id, dataset_id, list_sort(list_distinct(list_filter(list_transform(r, lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> ''))) AS basket FROM raw),
b AS (SELECT * FROM c WHERE len(basket) > 0)
SELECT txn_id, dataset_id, basket, len(basket)::INT AS size FROM b
