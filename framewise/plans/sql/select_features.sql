-- Position 2 (0-based) of each feature vector.
SELECT row_id, CASE WHEN features IS NULL THEN NULL ELSE [features[3]] END AS selected, label FROM feature_rows
