-- Final predictions of the stream: frames that received a raw row of the model.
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
sizes AS (SELECT DISTINCT video_id, frame_id, width, height FROM frames),
geometry AS (
  SELECT video_id, frame_id, width AS w, height AS h,
         CAST(((CAST(height AS BIGINT) * 640 + CAST(greatest(width, height) AS BIGINT) * 32 - 1)
               // (CAST(greatest(width, height) AS BIGINT) * 32)) * 32 AS DOUBLE) AS mh,
         CAST(((CAST(width AS BIGINT) * 640 + CAST(greatest(width, height) AS BIGINT) * 32 - 1)
               // (CAST(greatest(width, height) AS BIGINT) * 32)) * 32 AS DOUBLE) AS mw
  FROM sizes
),
gains AS (SELECT *, least(mh / h, mw / w) AS gain FROM geometry),
rescaled AS (
  SELECT k.video_id, k.frame_id, k.rank, k.label_id, k.score,
         least(greatest((k.xmin - (g.mw - g.w * g.gain) / 2) / g.gain, 0), g.w) AS xmin,
         least(greatest((k.ymin - (g.mh - g.h * g.gain) / 2) / g.gain, 0), g.h) AS ymin,
         least(greatest((k.xmax - (g.mw - g.w * g.gain) / 2) / g.gain, 0), g.w) AS xmax,
         least(greatest((k.ymax - (g.mh - g.h * g.gain) / 2) / g.gain, 0), g.h) AS ymax
  FROM kept k JOIN gains g ON g.video_id = k.video_id AND g.frame_id = k.frame_id
),
rounded AS (
  SELECT r.video_id, r.frame_id, r.rank, r.label_id, d.label, round_even(CAST(r.score AS DOUBLE), 2) AS score,
         [CAST(round_even(r.xmin, 0) AS INTEGER), CAST(round_even(r.ymin, 0) AS INTEGER),
          CAST(round_even(r.xmax, 0) AS INTEGER), CAST(round_even(r.ymax, 0) AS INTEGER)] AS box
  FROM rescaled r JOIN dict d ON d.label_id = r.label_id
),
frame_preds AS (
  SELECT video_id, frame_id,
         list({'box': box, 'label_id': label_id, 'label': label, 'score': score} ORDER BY rank) AS preds
  FROM rounded GROUP BY video_id, frame_id
),
all_preds AS (
  SELECT s.video_id, s.frame_id, coalesce(p.preds, []) AS preds
  FROM (SELECT DISTINCT video_id, frame_id FROM frames) s
  LEFT JOIN frame_preds p ON p.video_id = s.video_id AND p.frame_id = s.frame_id
),
touched AS (
  SELECT DISTINCT video_id, frame_id FROM raw_detections
  WHERE model_name = 'frame_detector' AND model_version = 3
)
SELECT a.* FROM all_preds a JOIN touched t ON t.video_id = a.video_id AND t.frame_id = a.frame_id
