-- Each usable eval row with the class of its nearest training centroid.
WITH t AS (SELECT klass, features FROM feature_rows WHERE split = 'train' AND features IS NOT NULL AND len(features) = 4 AND len(list_filter(features, lambda v: v IS NOT NULL)) = 4),
c AS (SELECT klass, avg(features[1]) AS c1, avg(features[2]) AS c2, avg(features[3]) AS c3, avg(features[4]) AS c4
      FROM t GROUP BY klass),
e AS (SELECT row_id, features FROM feature_rows WHERE split = 'eval' AND features IS NOT NULL AND len(features) = 4 AND len(list_filter(features, lambda v: v IS NOT NULL)) = 4),
d AS (
  SELECT e.row_id, c.klass,
         (e.features[1] - c.c1) ^ 2 + (e.features[2] - c.c2) ^ 2 + (e.features[3] - c.c3) ^ 2 + (e.features[4] - c.c4) ^ 2 AS distance
  FROM e, c
)
SELECT row_id, CAST(arg_min(klass, (distance, klass)) AS INTEGER) AS prediction, min(distance) AS distance
FROM d GROUP BY row_id
