-- Frames thinned to 1 fps by the exact rate rule, source ids kept.
WITH rates AS (
  SELECT video_id, CAST(round(native_fps * 1000000) AS BIGINT) AS n FROM videos WHERE native_fps IS NOT NULL
),
sampled AS (
  SELECT DISTINCT f.video_id, f.frame_id
  FROM frames f JOIN rates r ON r.video_id = f.video_id
  WHERE f.frame_id = 0 OR (f.frame_id * 1000000) // r.n > ((f.frame_id - 1) * 1000000) // r.n
)
SELECT DISTINCT ON (f.video_id, f.frame_id) f.video_id, f.frame_id, f.ts, f.width, f.height, f.image_data
FROM frames f JOIN sampled s ON s.video_id = f.video_id AND s.frame_id = f.frame_id
ORDER BY f.video_id, f.frame_id
