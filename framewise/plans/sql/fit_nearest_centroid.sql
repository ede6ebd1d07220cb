-- Mean training feature vector per class.
WITH t AS (SELECT klass, features FROM feature_rows WHERE split = 'train' AND features IS NOT NULL AND len(features) = 4 AND len(list_filter(features, lambda v: v IS NOT NULL)) = 4)
SELECT klass, [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4])] AS centroid, count(*) AS rows
FROM t GROUP BY klass
