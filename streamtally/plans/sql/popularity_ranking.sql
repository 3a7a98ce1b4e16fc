WITH {{behavior}}
SELECT CAST(row_number() OVER (ORDER BY score DESC, page_id) AS INTEGER) AS rank, page_id, score
FROM seeded
