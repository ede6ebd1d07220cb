-- Dictionary entries named 'person' or 'door', or numbered 56 or 24.
WITH dict AS (
  SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS label_id, name AS label FROM categories
)
SELECT label_id AS id, label FROM dict
WHERE label IN ('person', 'door') OR label_id IN (56, 24)
ORDER BY id
