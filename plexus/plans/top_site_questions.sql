-- The hundred highest-voted questions of each Q&A site after de-duplication per site and id.
WITH pg AS (SELECT site, unnest(pages) AS p FROM site_pages),
it AS (SELECT site, unnest(p.items) AS i FROM pg),
f AS (
  SELECT site, i.question_id AS qid, i.title AS title, i.body AS body, i.owner.display_name AS author,
         i.score AS score, i.answer_count AS answer_count, i.creation_date AS creation_date
  FROM it WHERE i.question_id IS NOT NULL AND i.title IS NOT NULL
), d AS (
  SELECT * FROM f
  QUALIFY row_number() OVER (
    PARTITION BY site, qid
    ORDER BY score DESC NULLS LAST, creation_date DESC NULLS LAST, title ASC, body ASC NULLS LAST,
             author ASC NULLS LAST, answer_count ASC NULLS LAST) = 1
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY site
    ORDER BY score DESC NULLS LAST, creation_date DESC NULLS LAST, CAST(qid AS VARCHAR) ASC) AS rk
  FROM d
)
SELECT site AS original_topic, CAST(rk AS INTEGER) AS rank, CAST(qid AS VARCHAR) AS id, title, score AS upvotes
FROM r WHERE rk <= 100
