-- Every raw row's corner array as a named box and back.
SELECT video_id, frame_id, label_id, score,
       CASE WHEN box IS NOT NULL AND len(box) = 4 THEN {'xmin': box[1], 'ymin': box[2], 'xmax': box[3], 'ymax': box[4]} END AS box2d,
       CASE WHEN box IS NOT NULL AND len(box) = 4 THEN [box[1], box[2], box[3], box[4]] END AS box_back
FROM raw_detections
