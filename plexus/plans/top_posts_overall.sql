-- The thousand highest-scored forum posts of each subreddit over the whole collection.
WITH b AS (
  SELECT subreddit, data.id AS id, max(data.score) AS score
  FROM reddit_history
  WHERE data.id IS NOT NULL AND data.score IS NOT NULL
  GROUP BY subreddit, data.id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, id ASC) AS rk FROM b
)
SELECT subreddit, CAST(rk AS INTEGER) AS rank, id, score FROM r WHERE rk <= 1000
