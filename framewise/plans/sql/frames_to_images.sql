-- Each distinct frame's bytes wrapped as an image value when the length fits.
WITH f AS (SELECT DISTINCT ON (video_id, frame_id) * FROM frames ORDER BY video_id, frame_id)
SELECT video_id, frame_id,
       CASE WHEN image_data IS NOT NULL AND octet_length(image_data) = width * height * 3 THEN {'origin': CAST(NULL AS VARCHAR), 'height': height, 'width': width,
                                'n_channels': 3, 'mode': 16, 'data': image_data} END AS image
FROM f
