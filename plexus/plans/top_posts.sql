-- The ten highest-scored forum posts of each subreddit and UTC day.
WITH p AS (
  SELECT subreddit, data.id AS id, data.score AS score,
         CAST(make_timestamp(CAST(round(data.created_utc * 1000000) AS BIGINT)) AS DATE) AS day
  FROM reddit_history
  WHERE data.id IS NOT NULL AND data.score IS NOT NULL AND data.created_utc IS NOT NULL
), b AS (
  SELECT subreddit, day, id, max(score) AS score FROM p GROUP BY subreddit, day, id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY subreddit, day ORDER BY score DESC, id ASC) AS rk FROM b
)
SELECT subreddit, day, CAST(rk AS INTEGER) AS rank, id, score FROM r WHERE rk <= 10
