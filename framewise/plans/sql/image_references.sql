-- An image value per distinct listed image, made from its path.
WITH i AS (SELECT DISTINCT ON (image_id) * FROM images ORDER BY image_id)
SELECT image_id, 'data/coco_sample/train_sample/' || file_name AS uri,
       {'origin': 'data/coco_sample/train_sample/' || file_name, 'width': width, 'height': height,
        'data': CAST(NULL AS BLOB)} AS image,
       'data/coco_sample/train_sample/' || file_name AS origin_back
FROM i
