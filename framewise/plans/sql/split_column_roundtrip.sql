-- Distinct (image_id, split) rows whose split is exactly 'eval'.
SELECT DISTINCT image_id, split FROM images WHERE split = 'eval'
