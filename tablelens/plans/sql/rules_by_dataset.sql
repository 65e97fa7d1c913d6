-- key: dataset_id, antecedent, consequent
-- Rules mined within each dataset of at least 100 clean baskets, with that dataset's support threshold.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
raw AS (SELECT txn_id, dataset_id, CASE WHEN items IS NOT NULL THEN items ELSE string_split(items_csv, ',') END AS r FROM t),
c AS (SELECT txn_id, dataset_id, list_sort(list_distinct(list_filter(list_transform(r, lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> ''))) AS basket FROM raw),
b AS (SELECT * FROM c WHERE len(basket) > 0),
n AS (SELECT dataset_id, count(*) AS n FROM b GROUP BY 1 HAVING count(*) >= 100),
e AS (SELECT DISTINCT b.dataset_id, txn_id, unnest(basket) AS item FROM b JOIN n USING (dataset_id)),
f1 AS (SELECT e.dataset_id, item AS i1, count(*) AS freq FROM e JOIN n USING (dataset_id) GROUP BY 1, 2, n.n HAVING count(*) >= 0.05 * n.n),
e1 AS (SELECT e.* FROM e JOIN f1 ON e.dataset_id = f1.dataset_id AND e.item = f1.i1),
f2 AS (SELECT a.dataset_id, a.item AS i1, b2.item AS i2, count(*) AS freq FROM e1 a JOIN e1 b2 ON a.txn_id = b2.txn_id AND a.item < b2.item
       JOIN n ON n.dataset_id = a.dataset_id GROUP BY 1, 2, 3, n.n HAVING count(*) >= 0.05 * n.n),
t2 AS (SELECT a.dataset_id, a.txn_id, a.item AS i1, b2.item AS i2 FROM e1 a JOIN e1 b2 ON a.txn_id = b2.txn_id AND a.item < b2.item
       JOIN f2 ON f2.dataset_id = a.dataset_id AND f2.i1 = a.item AND f2.i2 = b2.item),
f3 AS (SELECT t2.dataset_id, t2.i1, t2.i2, c.item AS i3, count(*) AS freq FROM t2 JOIN e1 c ON c.txn_id = t2.txn_id AND c.item > t2.i2
       JOIN n ON n.dataset_id = t2.dataset_id GROUP BY 1, 2, 3, 4, n.n HAVING count(*) >= 0.05 * n.n),
t3 AS (SELECT t2.dataset_id, t2.txn_id, t2.i1, t2.i2, c.item AS i3 FROM t2 JOIN e1 c ON c.txn_id = t2.txn_id AND c.item > t2.i2
       JOIN f3 ON f3.dataset_id = t2.dataset_id AND f3.i1 = t2.i1 AND f3.i2 = t2.i2 AND f3.i3 = c.item),
f4 AS (SELECT t3.dataset_id, t3.i1, t3.i2, t3.i3, d.item AS i4, count(*) AS freq FROM t3 JOIN e1 d ON d.txn_id = t3.txn_id AND d.item > t3.i3
       JOIN n ON n.dataset_id = t3.dataset_id GROUP BY 1, 2, 3, 4, 5, n.n HAVING count(*) >= 0.05 * n.n),
sets AS (
  SELECT dataset_id, [i1] AS items, freq FROM f1
  UNION ALL SELECT dataset_id, [i1, i2], freq FROM f2
  UNION ALL SELECT dataset_id, [i1, i2, i3], freq FROM f3
  UNION ALL SELECT dataset_id, [i1, i2, i3, i4], freq FROM f4
),
rules AS (
  SELECT s.dataset_id, list_filter(s.items, lambda x: x <> c.item) AS antecedent, c.item AS consequent, s.freq
  FROM sets s, unnest(s.items) AS c(item) WHERE len(s.items) >= 2
),
scored AS (
  SELECT r.dataset_id, r.antecedent, r.consequent, r.freq / a.freq AS confidence,
         (r.freq / a.freq) / (c.freq / n.n) AS lift, r.freq / n.n AS support
  FROM rules r JOIN sets a ON a.dataset_id = r.dataset_id AND a.items = r.antecedent
  JOIN sets c ON c.dataset_id = r.dataset_id AND c.items = [r.consequent] JOIN n ON n.dataset_id = r.dataset_id
)
SELECT dataset_id, antecedent, consequent, confidence, lift, support FROM scored WHERE confidence >= 0.3
