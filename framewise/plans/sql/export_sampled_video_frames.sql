-- Frames thinned to 5 fps with exact RGB bytes.
WITH rates AS (
  SELECT video_id, CAST(round(native_fps * 1000000) AS BIGINT) AS n FROM videos WHERE native_fps IS NOT NULL
),
exported AS (
  SELECT DISTINCT ON (f.video_id, f.frame_id) f.video_id, f.frame_id, f.ts, f.width, f.height, f.image_data
  FROM frames f JOIN rates r ON r.video_id = f.video_id
  WHERE (f.frame_id = 0 OR (f.frame_id * 5000000) // r.n > ((f.frame_id - 1) * 5000000) // r.n)
    AND f.image_data IS NOT NULL AND octet_length(f.image_data) = f.width * f.height * 3
  ORDER BY f.video_id, f.frame_id
)
SELECT * FROM exported
