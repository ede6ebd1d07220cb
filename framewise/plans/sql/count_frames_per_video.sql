-- Per video: distinct frames, id span, ids never decoded, frames with bad pixel data.
WITH f AS (
  SELECT DISTINCT ON (video_id, frame_id) * FROM frames ORDER BY video_id, frame_id
)
SELECT video_id, count(*) AS frames, min(frame_id) AS first_frame, max(frame_id) AS last_frame,
       max(frame_id) - min(frame_id) + 1 - count(*) AS missing,
       count(*) FILTER (WHERE image_data IS NULL OR octet_length(image_data) <> width * height * 3) AS bad_pixels
FROM f GROUP BY video_id
