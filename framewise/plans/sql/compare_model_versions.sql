-- val_ metrics of feature_regressor version 4 and of its latest version on the same eval rows.
WITH a AS (SELECT * FROM model_versions WHERE name = 'feature_regressor' AND version = 4),
     b AS (SELECT * FROM model_versions WHERE name = 'feature_regressor' ORDER BY version DESC LIMIT 1),
a_scored AS (
  SELECT f.label, (CASE WHEN f.features IS NOT NULL AND len(f.features) = len(a.coefficients)
            AND len(list_filter(f.features, lambda v: v IS NOT NULL)) = len(a.coefficients)
       THEN a.intercept + list_sum(list_transform(range(1, len(a.coefficients) + 1),
                                                  lambda j: f.features[j] * a.coefficients[j])) END) AS prediction
  FROM feature_rows f, a
  WHERE f.split = 'eval' AND f.label IS NOT NULL AND f.features IS NOT NULL AND len(f.features) = 4 AND len(list_filter(f.features, lambda v: v IS NOT NULL)) = 4
),
a_m AS (
  SELECT avg(abs(label - prediction)) AS mae, avg((label - prediction) ^ 2) AS mse,
         1 - sum((label - prediction) ^ 2) / (var_pop(label) * count(*)) AS r2
  FROM a_scored
),
b_scored AS (
  SELECT f.label, (CASE WHEN f.features IS NOT NULL AND len(f.features) = len(b.coefficients)
            AND len(list_filter(f.features, lambda v: v IS NOT NULL)) = len(b.coefficients)
       THEN b.intercept + list_sum(list_transform(range(1, len(b.coefficients) + 1),
                                                  lambda j: f.features[j] * b.coefficients[j])) END) AS prediction
  FROM feature_rows f, b
  WHERE f.split = 'eval' AND f.label IS NOT NULL AND f.features IS NOT NULL AND len(f.features) = 4 AND len(list_filter(f.features, lambda v: v IS NOT NULL)) = 4
),
b_m AS (
  SELECT avg(abs(label - prediction)) AS mae, avg((label - prediction) ^ 2) AS mse,
         1 - sum((label - prediction) ^ 2) / (var_pop(label) * count(*)) AS r2
  FROM b_scored
),
va AS (SELECT version FROM a), vb AS (SELECT version FROM b)
SELECT m.metric, (SELECT version FROM va) AS version_a, m.value_a, (SELECT version FROM vb) AS version_b, m.value_b
FROM (
  SELECT 'val_mean_absolute_error' AS metric, a_m.mae AS value_a, b_m.mae AS value_b FROM a_m, b_m
  UNION ALL SELECT 'val_mean_squared_error', a_m.mse, b_m.mse FROM a_m, b_m
  UNION ALL SELECT 'val_root_mean_squared_error', sqrt(a_m.mse), sqrt(b_m.mse) FROM a_m, b_m
  UNION ALL SELECT 'val_r2_score', a_m.r2, b_m.r2 FROM a_m, b_m
  UNION ALL SELECT 'val_score', a_m.r2, b_m.r2 FROM a_m, b_m
) m
