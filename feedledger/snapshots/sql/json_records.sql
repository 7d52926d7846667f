-- The elements that are objects, with their place among all elements.
-- uses: verdicts
SELECT * FROM (
  SELECT * EXCLUDE (elements), generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS record
  FROM verdicts)
WHERE json_type(record) = 'OBJECT'
