WITH {{behavior}}
SELECT *, CAST(timezone('UTC', ts) AS DATE) AS date, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour FROM behavior
