-- Decoded frames of video 77 strictly between frames 1000 and 1100.
SELECT DISTINCT ON (frame_id) frame_id, ts, width, height, image_data
FROM frames WHERE video_id = 77 AND frame_id > 1000 AND frame_id < 1100
ORDER BY frame_id
