-- Each video with its stored segment, or the span of its decoded frames.
WITH spans AS (SELECT video_id, min(frame_id) AS a, max(frame_id) AS b FROM frames GROUP BY video_id)
SELECT v.video_id, {'uri': v.uri} AS video,
       CASE WHEN v.segment IS NOT NULL THEN v.segment
            WHEN s.a IS NOT NULL THEN {'start_frame': s.a, 'end_frame': s.b + 1} END AS segment
FROM videos v LEFT JOIN spans s ON s.video_id = v.video_id
