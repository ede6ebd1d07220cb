-- One nested row per image with at least one valid annotation.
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
nested AS (
  SELECT image_id,
         list({'ann_id': ann_id,
               'box2d': {'xmin': bbox[1], 'ymin': bbox[2], 'xmax': bbox[1] + bbox[3], 'ymax': bbox[2] + bbox[4]},
               'name': name, 'category_id': category_id} ORDER BY ann_id) AS annotations
  FROM classified WHERE reason IS NULL GROUP BY image_id
),
dataset AS (
  SELECT 'data/coco_sample/train_sample/' || i.file_name AS image_path,
         {'origin': 'data/coco_sample/train_sample/' || i.file_name, 'width': i.width, 'height': i.height} AS image,
         i.image_id, n.annotations
  FROM (SELECT DISTINCT ON (image_id) * FROM images ORDER BY image_id) i JOIN nested n ON n.image_id = i.image_id
)
SELECT * FROM dataset
