-- Users of the latest export with typed flags and real nulls; one row per user id.
WITH e AS (SELECT * FROM user_exports WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_exports)),
r AS (
  SELECT coalesce(CAST(doc_key.id AS VARCHAR), md5(doc_key.name)) AS user_id,
         doc_key.name AS name,
         username,
         snapshot_date,
         CASE sports WHEN 'True' THEN true WHEN 'False' THEN false END AS sports,
         CASE tech WHEN 'True' THEN true WHEN 'False' THEN false END AS tech,
         CASE video WHEN 'True' THEN true WHEN 'False' THEN false END AS video,
         CASE WHEN favorite_sport = 'None' THEN NULL ELSE favorite_sport END AS favorite_sport,
         CASE WHEN favorite_league = 'None' THEN NULL ELSE favorite_league END AS favorite_league,
         CASE WHEN favorite_athlete = 'None' THEN NULL ELSE favorite_athlete END AS favorite_athlete,
         CASE WHEN favorite_team = 'None' THEN NULL ELSE favorite_team END AS favorite_team,
         CASE WHEN favorite_brand = 'None' THEN NULL ELSE favorite_brand END AS favorite_brand,
         CASE WHEN favorite_movie = 'None' THEN NULL ELSE favorite_movie END AS favorite_movie,
         CASE WHEN favorite_genre = 'None' THEN NULL ELSE favorite_genre END AS favorite_genre,
         CASE WHEN favorite_actor = 'None' THEN NULL ELSE favorite_actor END AS favorite_actor,
         CASE WHEN favorite_director = 'None' THEN NULL ELSE favorite_director END AS favorite_director,
         TRY_CAST(tech_dummy_id AS INTEGER) AS tech_dummy_id
  FROM e
)
SELECT user_id, name, username, snapshot_date, sports, tech, video, favorite_sport, favorite_league, favorite_athlete, favorite_team, favorite_brand, favorite_movie, favorite_genre, favorite_actor, favorite_director, tech_dummy_id FROM r
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY name ASC NULLS FIRST, username ASC NULLS FIRST, snapshot_date ASC NULLS FIRST, sports ASC NULLS FIRST, tech ASC NULLS FIRST, video ASC NULLS FIRST, favorite_sport ASC NULLS FIRST, favorite_league ASC NULLS FIRST, favorite_athlete ASC NULLS FIRST, favorite_team ASC NULLS FIRST, favorite_brand ASC NULLS FIRST, favorite_movie ASC NULLS FIRST, favorite_genre ASC NULLS FIRST, favorite_actor ASC NULLS FIRST, favorite_director ASC NULLS FIRST, tech_dummy_id ASC NULLS FIRST) = 1
