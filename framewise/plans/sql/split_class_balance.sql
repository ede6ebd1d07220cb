-- Per split and category: valid annotations, their share, and the split's totals.
WITH anns AS (SELECT DISTINCT ON (ann_id) * FROM annotations ORDER BY ann_id),
cats AS (SELECT id, name FROM categories),
listed AS (SELECT DISTINCT image_id FROM images),
classified AS (
  SELECT a.ann_id, a.image_id, a.category_id, a.bbox, c.name,
         CASE WHEN a.bbox IS NULL OR len(a.bbox) <> 4 OR len(list_filter(a.bbox, lambda v: v IS NOT NULL)) <> 4
                   OR a.bbox[3] < 0 OR a.bbox[4] < 0 THEN 'bad_bbox'
              WHEN c.id IS NULL THEN 'unknown_category'
              WHEN l.image_id IS NULL THEN 'unknown_image' END AS reason
  FROM anns a LEFT JOIN cats c ON c.id = a.category_id LEFT JOIN listed l ON l.image_id = a.image_id
),
placed AS (
  SELECT s.split, c.image_id, c.category_id
  FROM classified c JOIN (SELECT DISTINCT image_id, split FROM images) s USING (image_id)
  WHERE c.reason IS NULL AND s.split IN ('train', 'eval', 'test')
),
totals AS (SELECT split, count(DISTINCT image_id) AS images, count(*) AS annotations FROM placed GROUP BY split),
counts AS (SELECT split, category_id, count(*) AS annotations FROM placed GROUP BY split, category_id)
SELECT s.split, c.id AS category_id, c.name, coalesce(t.images, 0) AS split_images,
       coalesce(t.annotations, 0) AS split_annotations, coalesce(n.annotations, 0) AS annotations,
       coalesce(n.annotations, 0) / t.annotations AS share
FROM categories c CROSS JOIN (VALUES ('train'), ('eval'), ('test')) s(split)
LEFT JOIN totals t ON t.split = s.split
LEFT JOIN counts n ON n.split = s.split AND n.category_id = c.id
