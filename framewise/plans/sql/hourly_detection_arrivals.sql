-- Distinct raw rows and distinct frames per video and UTC hour of arrival.
WITH d AS (SELECT DISTINCT * FROM raw_detections)
SELECT video_id, date_trunc('hour', scored_at) AS window_start, count(*) AS rows, count(DISTINCT frame_id) AS frames
FROM d GROUP BY ALL
