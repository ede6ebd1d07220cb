-- Per category: distinct valid annotations and images holding one.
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
counts AS (
  SELECT category_id, count(*) AS annotations, count(DISTINCT image_id) AS images
  FROM classified WHERE reason IS NULL GROUP BY category_id
)
SELECT c.id AS category_id, c.name, coalesce(n.annotations, 0) AS annotations, coalesce(n.images, 0) AS images
FROM categories c LEFT JOIN counts n ON n.category_id = c.id
