-- Daily forum posts per listing date and topic, over the latest landed version of each object.
WITH l AS (SELECT object_name, arg_max(posts, landed_at) AS posts FROM listings GROUP BY object_name),
e AS (SELECT object_name, unnest(map_keys(posts)) AS sub, unnest(map_values(posts)) AS children FROM l),
c AS (SELECT object_name, sub, unnest(children) AS ch FROM e)
SELECT TRY_CAST(regexp_extract(object_name, '^reddit/daily_top_posts/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS post_date,
       CASE WHEN sub IN ('AskReddit', 'DoesAnybodyElse', 'questions', 'ask', 'TrueAskReddit') THEN 'General Chat'
            WHEN sub = 'NoStupidQuestions' THEN 'Advice & Life'
            WHEN sub IN ('ExplainLikeImFive', 'askscience') THEN 'Science'
            WHEN sub = 'AskHistorians' THEN 'History'
            WHEN sub IN ('AskMen', 'AskWomen', 'Ask_Politics') THEN 'Social & Culture'
            WHEN sub = 'AskScienceFiction' THEN 'Entertainment & Fiction'
            WHEN sub = 'AskEngineers' THEN 'Engineering'
            ELSE 'Other' END AS topic,
       CAST(count(*) AS BIGINT) AS posts,
       CAST(count(DISTINCT object_name) AS BIGINT) AS objects
FROM c
WHERE ch.data IS NOT NULL
GROUP BY 1, 2
