-- Accuracy and support-weighted precision, recall and F1 of the nearest-centroid classifier.
WITH t AS (SELECT klass, features FROM feature_rows WHERE split = 'train' AND features IS NOT NULL AND len(features) = 4 AND len(list_filter(features, lambda v: v IS NOT NULL)) = 4),
c AS (SELECT klass, avg(features[1]) AS c1, avg(features[2]) AS c2, avg(features[3]) AS c3, avg(features[4]) AS c4
      FROM t GROUP BY klass),
e AS (SELECT row_id, klass, features FROM feature_rows WHERE split = 'eval' AND features IS NOT NULL AND len(features) = 4 AND len(list_filter(features, lambda v: v IS NOT NULL)) = 4),
d AS (
  SELECT e.row_id, e.klass AS actual, c.klass AS k,
         (e.features[1] - c.c1) ^ 2 + (e.features[2] - c.c2) ^ 2 + (e.features[3] - c.c3) ^ 2 + (e.features[4] - c.c4) ^ 2 AS dist
  FROM e, c
),
p AS (SELECT row_id, any_value(actual) AS actual, arg_min(k, (dist, k)) AS predicted FROM d GROUP BY row_id),
per AS (
  SELECT a.c, a.support, coalesce(pr.n, 0) AS predicted, coalesce(ok.n, 0) AS correct
  FROM (SELECT actual AS c, count(*) AS support FROM p GROUP BY actual) a
  LEFT JOIN (SELECT predicted AS c, count(*) AS n FROM p GROUP BY predicted) pr ON pr.c = a.c
  LEFT JOIN (SELECT actual AS c, count(*) AS n FROM p WHERE actual = predicted GROUP BY actual) ok ON ok.c = a.c
),
m AS (
  SELECT c, support, correct,
         CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS prec,
         correct / support AS rec
  FROM per
),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM m),
tot AS (
  SELECT sum(correct) / sum(support) AS acc, sum(prec * support) / sum(support) AS p,
         sum(rec * support) / sum(support) AS r, sum(f1 * support) / sum(support) AS f
  FROM f
)
SELECT 'val_accuracy_score' AS metric, acc AS value FROM tot
UNION ALL SELECT 'val_precision_score', p FROM tot
UNION ALL SELECT 'val_recall_score', r FROM tot
UNION ALL SELECT 'val_f1_score', f FROM tot
UNION ALL SELECT 'val_score', acc FROM tot
