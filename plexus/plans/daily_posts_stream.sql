-- One row per post of the latest landed version of every daily listing object.
WITH l AS (SELECT object_name, arg_max(posts, landed_at) AS posts FROM listings GROUP BY object_name),
e AS (SELECT object_name, unnest(map_keys(posts)) AS sub, unnest(map_values(posts)) AS children FROM l),
c AS (SELECT object_name, sub, unnest(children) AS ch FROM e)
SELECT replace(regexp_replace(object_name, '^reddit/daily_top_posts/', ''), '.json', '.csv') AS output_name,
       'reddit' AS source,
       sub AS subreddit,
       CASE WHEN sub IN ('AskReddit', 'DoesAnybodyElse', 'questions', 'ask', 'TrueAskReddit') THEN 'General Chat'
            WHEN sub = 'NoStupidQuestions' THEN 'Advice & Life'
            WHEN sub IN ('ExplainLikeImFive', 'askscience') THEN 'Science'
            WHEN sub = 'AskHistorians' THEN 'History'
            WHEN sub IN ('AskMen', 'AskWomen', 'Ask_Politics') THEN 'Social & Culture'
            WHEN sub = 'AskScienceFiction' THEN 'Entertainment & Fiction'
            WHEN sub = 'AskEngineers' THEN 'Engineering'
            ELSE 'Other' END AS topic,
       ch.data.id AS id, ch.data.author AS author, ch.data.title AS title,
       ch.data.score AS upvotes, ch.data.num_comments AS num_comments,
       make_timestamp(CAST(round(ch.data.created_utc * 1000000) AS BIGINT)) AS created_utc_ts
FROM c
WHERE ch.data IS NOT NULL
