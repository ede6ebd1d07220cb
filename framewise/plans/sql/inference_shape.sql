-- Model input size per image: long side to 640, sides rounded up to multiples of 32.
WITH i AS (SELECT DISTINCT ON (image_id) * FROM images ORDER BY image_id)
SELECT image_id, width, height,
       CAST(((CAST(height AS BIGINT) * 640 + CAST(greatest(width, height) AS BIGINT) * 32 - 1)
             // (CAST(greatest(width, height) AS BIGINT) * 32)) * 32 AS INTEGER) AS model_height,
       CAST(((CAST(width AS BIGINT) * 640 + CAST(greatest(width, height) AS BIGINT) * 32 - 1)
             // (CAST(greatest(width, height) AS BIGINT) * 32)) * 32 AS INTEGER) AS model_width,
       640.0 / greatest(width, height) AS gain
FROM i WHERE width IS NOT NULL AND height IS NOT NULL
