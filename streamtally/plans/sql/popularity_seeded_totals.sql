WITH {{behavior}}
SELECT page_id, score FROM seeded
