-- Articles whose title no recorded model call has attempted yet.
SELECT DISTINCT nullif(regexp_extract(source_file, 'wikipedia_(.+)_pages\.json', 1), '') AS category, title
FROM articles
WHERE title NOT IN (SELECT article_title FROM qa_responses)
