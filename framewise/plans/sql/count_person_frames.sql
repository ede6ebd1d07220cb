-- Sampled frames (1 fps) with and without a kept 'person' detection.
WITH RECURSIVE
dict AS (
  SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS label_id, name AS label FROM categories
),
model_rows AS (
  SELECT DISTINCT video_id, frame_id, label_id, score, box FROM raw_detections
  WHERE model_name = 'frame_detector' AND model_version = 3
),
cand AS (
  SELECT video_id, frame_id, label_id, score,
         CAST(box[1] AS DOUBLE) AS xmin, CAST(box[2] AS DOUBLE) AS ymin,
         CAST(box[3] AS DOUBLE) AS xmax, CAST(box[4] AS DOUBLE) AS ymax
  FROM model_rows
  WHERE score IS NOT NULL AND score > 0.25 AND box IS NOT NULL AND len(box) = 4
    AND box[1] IS NOT NULL AND box[2] IS NOT NULL AND box[3] IS NOT NULL AND box[4] IS NOT NULL
    AND box[1] < box[3] AND box[2] < box[4]
    AND label_id >= 0 AND label_id < (SELECT count(*) FROM categories)
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY video_id, frame_id, label_id
                               ORDER BY score DESC, xmin, ymin, xmax, ymax) AS rn
  FROM cand
),
nms(video_id, frame_id, label_id, rn, kept) AS (
  SELECT video_id, frame_id, label_id, rn,
         [{'score': score, 'xmin': xmin, 'ymin': ymin, 'xmax': xmax, 'ymax': ymax}]
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT n.video_id, n.frame_id, n.label_id, o.rn,
         CASE WHEN list_bool_or(list_transform(n.kept, lambda k:
                (greatest(0, least(k.xmax, o.xmax) - greatest(k.xmin, o.xmin))
                 * greatest(0, least(k.ymax, o.ymax) - greatest(k.ymin, o.ymin)))
                / ((k.xmax - k.xmin) * (k.ymax - k.ymin) + (o.xmax - o.xmin) * (o.ymax - o.ymin)
                   - greatest(0, least(k.xmax, o.xmax) - greatest(k.xmin, o.xmin))
                     * greatest(0, least(k.ymax, o.ymax) - greatest(k.ymin, o.ymin))) > 0.45))
              THEN n.kept
              ELSE list_append(n.kept, {'score': o.score, 'xmin': o.xmin, 'ymin': o.ymin, 'xmax': o.xmax, 'ymax': o.ymax})
         END
  FROM nms n JOIN ordered o
    ON o.video_id = n.video_id AND o.frame_id = n.frame_id AND o.label_id = n.label_id AND o.rn = n.rn + 1
),
final_sets AS (
  SELECT video_id, frame_id, label_id, arg_max(kept, rn) AS kept FROM nms GROUP BY video_id, frame_id, label_id
),
kept_rows AS (
  SELECT video_id, frame_id, label_id, unnest(kept) AS k FROM final_sets
),
ranked AS (
  SELECT video_id, frame_id, label_id, k.score AS score, k.xmin AS xmin, k.ymin AS ymin, k.xmax AS xmax, k.ymax AS ymax,
         CAST(row_number() OVER (PARTITION BY video_id, frame_id
                                 ORDER BY k.score DESC, label_id, k.xmin, k.ymin, k.xmax, k.ymax) - 1 AS INTEGER) AS rank
  FROM kept_rows
),
kept AS (SELECT * FROM ranked WHERE rank < 300),
rates AS (
  SELECT video_id, CAST(round(native_fps * 1000000) AS BIGINT) AS n FROM videos WHERE native_fps IS NOT NULL
),
sampled AS (
  SELECT DISTINCT f.video_id, f.frame_id
  FROM frames f JOIN rates r ON r.video_id = f.video_id
  WHERE f.frame_id = 0 OR (f.frame_id * 1000000) // r.n > ((f.frame_id - 1) * 1000000) // r.n
),
persons AS (
  SELECT DISTINCT k.video_id, k.frame_id FROM kept k JOIN dict d ON d.label_id = k.label_id WHERE d.label = 'person'
)
SELECT p.frame_id IS NOT NULL AS is_person, count(*) AS count
FROM sampled s LEFT JOIN persons p ON p.video_id = s.video_id AND p.frame_id = s.frame_id
GROUP BY 1
