-- Q&A-site questions (one per site and question id) per mapped topic and site.
WITH pg AS (SELECT site, unnest(pages) AS p FROM site_pages),
it AS (SELECT site, unnest(p.items) AS i FROM pg),
k AS (
  SELECT DISTINCT site, i.question_id AS qid FROM it
  WHERE i.question_id IS NOT NULL AND i.title IS NOT NULL
)
SELECT CASE WHEN site IN ('stackoverflow', 'softwareengineering', 'superuser', 'askubuntu') THEN 'Tech'
            WHEN site IN ('movies', 'gaming', 'worldbuilding') THEN 'Film'
            ELSE 'Other' END AS topic,
       site AS original_topic,
       CAST(count(*) AS BIGINT) AS questions
FROM k
GROUP BY 1, 2
