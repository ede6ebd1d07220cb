-- Category names numbered from 0 in id order.
WITH dict AS (
  SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS label_id, name AS label FROM categories
)
SELECT label_id AS id, label FROM dict
