-- Eval rows scored with version 1, then with the latest version.
WITH a AS (SELECT * FROM model_versions WHERE name = 'feature_regressor' AND version = 1),
     b AS (SELECT * FROM model_versions WHERE name = 'feature_regressor' ORDER BY version DESC LIMIT 1)
SELECT f.row_id,
       (CASE WHEN f.features IS NOT NULL AND len(f.features) = len(a.coefficients)
            AND len(list_filter(f.features, lambda v: v IS NOT NULL)) = len(a.coefficients)
       THEN a.intercept + list_sum(list_transform(range(1, len(a.coefficients) + 1),
                                                  lambda j: f.features[j] * a.coefficients[j])) END) AS before,
       (CASE WHEN f.features IS NOT NULL AND len(f.features) = len(b.coefficients)
            AND len(list_filter(f.features, lambda v: v IS NOT NULL)) = len(b.coefficients)
       THEN b.intercept + list_sum(list_transform(range(1, len(b.coefficients) + 1),
                                                  lambda j: f.features[j] * b.coefficients[j])) END) AS after
FROM feature_rows f, a, b WHERE f.split = 'eval'
