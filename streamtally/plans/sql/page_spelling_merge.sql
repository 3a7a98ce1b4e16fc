WITH {{behavior}}, digits AS (
  SELECT *, regexp_extract(page_id, '^[\t-\r \x{00A0}]*[pP][aA][gG][eE]([0-9]+)(\.[hH][tT][mM][lL])?[\t-\r \x{00A0}]*$', 1) AS d FROM seeded
), pages AS (
  SELECT CASE WHEN d = '' THEN nfc_normalize(page_id) WHEN ltrim(d, '0') = '' THEN 'page0' ELSE 'page' || ltrim(d, '0') END AS page, score
  FROM digits
)
SELECT page AS page_id, count(*) AS spellings, sum(score) AS score FROM pages GROUP BY page
