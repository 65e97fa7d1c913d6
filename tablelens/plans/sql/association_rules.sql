-- key: antecedent, consequent
-- Rules with one consequent and confidence of at least 0.3 from the frequent itemsets.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
raw AS (SELECT txn_id, dataset_id, CASE WHEN items IS NOT NULL THEN items ELSE string_split(items_csv, ',') END AS r FROM t),
c AS (SELECT txn_id, dataset_id, list_sort(list_distinct(list_filter(list_transform(r, lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> ''))) AS basket FROM raw),
b AS (SELECT * FROM c WHERE len(basket) > 0),
n AS (SELECT count(*) AS n FROM b),
e AS (SELECT DISTINCT txn_id, unnest(basket) AS item FROM b),
f1 AS (SELECT item AS i1, count(*) AS freq FROM e GROUP BY 1 HAVING count(*) >= 0.05 * (SELECT n FROM n)),
e1 AS (SELECT e.* FROM e JOIN f1 ON e.item = f1.i1),
f2 AS (SELECT a.item AS i1, b2.item AS i2, count(*) AS freq FROM e1 a JOIN e1 b2 ON a.txn_id = b2.txn_id AND a.item < b2.item
       GROUP BY 1, 2 HAVING count(*) >= 0.05 * (SELECT n FROM n)),
t2 AS (SELECT a.txn_id, a.item AS i1, b2.item AS i2 FROM e1 a JOIN e1 b2 ON a.txn_id = b2.txn_id AND a.item < b2.item
       JOIN f2 ON f2.i1 = a.item AND f2.i2 = b2.item),
f3 AS (SELECT t2.i1, t2.i2, c.item AS i3, count(*) AS freq FROM t2 JOIN e1 c ON c.txn_id = t2.txn_id AND c.item > t2.i2
       GROUP BY 1, 2, 3 HAVING count(*) >= 0.05 * (SELECT n FROM n)),
t3 AS (SELECT t2.txn_id, t2.i1, t2.i2, c.item AS i3 FROM t2 JOIN e1 c ON c.txn_id = t2.txn_id AND c.item > t2.i2
       JOIN f3 ON f3.i1 = t2.i1 AND f3.i2 = t2.i2 AND f3.i3 = c.item),
f4 AS (SELECT t3.i1, t3.i2, t3.i3, d.item AS i4, count(*) AS freq FROM t3 JOIN e1 d ON d.txn_id = t3.txn_id AND d.item > t3.i3
       GROUP BY 1, 2, 3, 4 HAVING count(*) >= 0.05 * (SELECT n FROM n)),
sets AS (
  SELECT [i1] AS items, freq FROM f1
  UNION ALL SELECT [i1, i2], freq FROM f2
  UNION ALL SELECT [i1, i2, i3], freq FROM f3
  UNION ALL SELECT [i1, i2, i3, i4], freq FROM f4
),
rules AS (
  SELECT list_filter(s.items, lambda x: x <> c.item) AS antecedent, c.item AS consequent, s.freq, s.items FROM sets s, unnest(s.items) AS c(item)
  WHERE len(s.items) >= 2
), scored AS (
  SELECT r.antecedent, r.consequent, r.freq / a.freq AS confidence,
         (r.freq / a.freq) / (c.freq / (SELECT n FROM n)) AS lift, r.freq / (SELECT n FROM n) AS support
  FROM rules r JOIN sets a ON a.items = r.antecedent JOIN sets c ON c.items = [r.consequent]
)
SELECT antecedent, consequent, confidence, lift, support FROM scored WHERE confidence >= 0.3
