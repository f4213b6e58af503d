-- Articles per category file with a grand total row.
WITH a AS (SELECT nullif(regexp_extract(source_file, 'wikipedia_(.+)_pages\.json', 1), '') AS category FROM articles)
SELECT category, CAST(count(*) AS BIGINT) AS articles FROM a GROUP BY ROLLUP (category)
