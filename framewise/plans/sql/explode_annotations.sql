-- One row per valid annotation with its 0-based position (ann_id order) in its image.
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
)
SELECT image_id,
       CAST(row_number() OVER (PARTITION BY image_id ORDER BY ann_id) - 1 AS INTEGER) AS pos,
       ann_id, category_id, name,
       bbox[1] AS xmin, bbox[2] AS ymin, bbox[1] + bbox[3] AS xmax, bbox[2] + bbox[4] AS ymax
FROM classified WHERE reason IS NULL
