-- The 20 usable rows with the largest row_id are 'test', the rest 'train'.
WITH u AS (SELECT row_id FROM feature_rows WHERE features IS NOT NULL AND len(features) = 4 AND len(list_filter(features, lambda v: v IS NOT NULL)) = 4 AND label IS NOT NULL)
SELECT row_id, CASE WHEN row_number() OVER (ORDER BY row_id DESC) <= 20 THEN 'test' ELSE 'train' END AS role FROM u
