-- key: dataset_id, size
-- Basket sizes per dataset and their share of the dataset's transactions.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
raw AS (SELECT txn_id, dataset_id, CASE WHEN items IS NOT NULL THEN items ELSE string_split(items_csv, ',') END AS r FROM t),
c AS (SELECT txn_id, dataset_id, list_sort(list_distinct(list_filter(list_transform(r, lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> ''))) AS basket FROM raw),
b AS (SELECT * FROM c WHERE len(basket) > 0),
s AS (SELECT dataset_id, len(basket)::INT AS size, count(*) AS transactions FROM b GROUP BY 1, 2)
SELECT dataset_id, size, transactions, transactions / sum(transactions) OVER (PARTITION BY dataset_id) AS share FROM s
