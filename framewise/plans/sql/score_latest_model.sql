-- Every feature row scored with the latest 'feature_regressor'.
WITH m AS (SELECT * FROM model_versions WHERE name = 'feature_regressor' ORDER BY version DESC LIMIT 1)
SELECT f.row_id, (CASE WHEN f.features IS NOT NULL AND len(f.features) = len(m.coefficients)
            AND len(list_filter(f.features, lambda v: v IS NOT NULL)) = len(m.coefficients)
       THEN m.intercept + list_sum(list_transform(range(1, len(m.coefficients) + 1),
                                                  lambda j: f.features[j] * m.coefficients[j])) END) AS prediction, m.version AS model_version
FROM feature_rows f, m
