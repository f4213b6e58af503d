-- Article titles held by two or more rows, with row and file counts.
SELECT title, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM articles GROUP BY title HAVING count(*) >= 2
