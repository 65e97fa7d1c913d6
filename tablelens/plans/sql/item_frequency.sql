-- key: item
-- Baskets containing each item, most popular first.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
raw AS (SELECT txn_id, dataset_id, CASE WHEN items IS NOT NULL THEN items ELSE string_split(items_csv, ',') END AS r FROM t),
c AS (SELECT txn_id, dataset_id, list_sort(list_distinct(list_filter(list_transform(r, lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> ''))) AS basket FROM raw),
b AS (SELECT * FROM c WHERE len(basket) > 0),
n AS (SELECT count(*) AS n FROM b),
i AS (SELECT unnest(basket) AS item FROM b),
f AS (SELECT item, count(*) AS baskets FROM i GROUP BY 1)
SELECT item, baskets, baskets / n AS share, row_number() OVER (ORDER BY baskets DESC, item) AS rank FROM f, n
