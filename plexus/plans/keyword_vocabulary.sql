-- The forum keyword vocabulary: document frequency and IDF weight of every kept term.
WITH f AS (
  SELECT subreddit, data.id AS id, data.author AS author, data.title AS title,
         data.created_utc AS created_utc, data.num_comments AS num_comments, data.score AS score,
         data.upvote_ratio AS upvote_ratio,
         lower(regexp_replace(data.selftext, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')) AS sc,
         lower(regexp_replace(data.title, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')) AS tc
  FROM reddit_history
  WHERE subreddit IN ('AskReddit', 'DoesAnybodyElse', 'questions', 'ask', 'TrueAskReddit', 'NoStupidQuestions', 'ExplainLikeImFive', 'askscience', 'AskHistorians', 'AskMen', 'AskWomen', 'Ask_Politics', 'AskScienceFiction', 'AskEngineers')
    AND data.id IS NOT NULL AND data.author IS NOT NULL AND data.title IS NOT NULL
), c AS (
  SELECT *, CASE WHEN length(sc) > 0 THEN sc ELSE tc END AS txt FROM f
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY score DESC NULLS LAST, created_utc ASC NULLS LAST, subreddit, title, author,
             CASE WHEN length(sc) > 0 THEN sc ELSE tc END ASC NULLS LAST, num_comments ASC NULLS LAST,
             upvote_ratio ASC NULLS LAST) = 1
), tok AS (
  SELECT id, list_filter(string_split_regex(txt, '[ \t\n\x0B\f\r]+'),
                         lambda x: x <> '' AND NOT list_contains(stop_words, x)) AS t
  FROM c, (SELECT ['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would', 'reddit', 'ask', 'question', 'thanks', 'please'] AS stop_words)
), terms AS (
  SELECT id, list_distinct(list_concat(
           t,
           CASE WHEN len(t) >= 2 THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) ELSE [] END,
           CASE WHEN len(t) >= 3 THEN list_transform(range(1, len(t) - 1), lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2]) ELSE [] END
         )) AS terms
  FROM tok
), n AS (SELECT count(*) AS n_docs FROM terms),
dt AS (SELECT id, unnest(terms) AS term FROM terms),
vocab AS (
  SELECT term, count(*) AS df FROM dt GROUP BY term HAVING count(*) >= 3
  ORDER BY df DESC, term ASC LIMIT 10000
), weighted AS (
  SELECT term, CAST(df AS BIGINT) AS df, ln((n_docs + 1.0) / (df + 1.0)) AS weight FROM vocab, n
)
SELECT term, df, weight FROM weighted
