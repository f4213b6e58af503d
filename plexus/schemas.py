"""Explicit schemas of the raw landing tables and of the tables the jobs write.

Every reader passes one of these schemas, so no job pays for schema inference,
a missing nested field reads as null instead of failing, and streams can start.
"""

from pyspark.sql import types as T

_POST_FIELDS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("upvote_ratio", T.DoubleType()),
    ]
)

# One forum post of the historic listing collection.
REDDIT_HISTORY = T.StructType(
    [T.StructField("subreddit", T.StringType()), T.StructField("data", _POST_FIELDS)]
)

# One landed daily listing object: subreddit -> top posts.
LISTINGS = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField(
            "posts",
            T.MapType(
                T.StringType(),
                T.ArrayType(T.StructType([T.StructField("data", _POST_FIELDS)])),
            ),
        ),
    ]
)

# One storage push notification, in either of the two envelopes.
NOTIFICATIONS = T.StructType(
    [
        T.StructField(
            "message",
            T.StructType(
                [
                    T.StructField("data", T.StringType()),
                    T.StructField("message_id", T.StringType()),
                    T.StructField("publish_time", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "message",
                        T.StructType(
                            [
                                T.StructField("data", T.StringType()),
                                T.StructField("message_id", T.StringType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField("subscription", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

_SITE_ITEM = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField(
            "owner", T.StructType([T.StructField("display_name", T.StringType())])
        ),
        T.StructField("score", T.LongType()),
        T.StructField("answer_count", T.LongType()),
        T.StructField("creation_date", T.LongType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

# One collected site of the Q&A network with its pages of questions.
SITE_PAGES = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField(
            "pages",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("has_more", T.BooleanType()),
                        T.StructField("items", T.ArrayType(_SITE_ITEM)),
                    ]
                )
            ),
        ),
        T.StructField("collection_timestamp", T.StringType()),
        T.StructField("items_count", T.LongType()),
    ]
)

# One trivia API call with its batch of questions.
TRIVIA_BATCHES = T.StructType(
    [
        T.StructField("response_code", T.LongType()),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("difficulty", T.StringType()),
                        T.StructField("category", T.StringType()),
                        T.StructField("question", T.StringType()),
                        T.StructField("correct_answer", T.StringType()),
                        T.StructField("incorrect_answers", T.ArrayType(T.StringType())),
                    ]
                )
            ),
        ),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# One encyclopedia article of a category file.
ARTICLES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

# One recorded model call for an article; also the generation ledger.
QA_RESPONSES = T.StructType(
    [
        T.StructField("article_title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("response", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

FAVORITE_COLUMNS = [
    "favorite_sport",
    "favorite_league",
    "favorite_athlete",
    "favorite_team",
    "favorite_brand",
    "favorite_movie",
    "favorite_genre",
    "favorite_actor",
    "favorite_director",
]

# One user document of one dated export; every value is a string.
USER_EXPORTS = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField(
            "doc_key",
            T.StructType(
                [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
            ),
        ),
        T.StructField("username", T.StringType()),
        T.StructField("sports", T.StringType()),
        T.StructField("tech", T.StringType()),
        T.StructField("video", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FAVORITE_COLUMNS]
    + [T.StructField("tech_dummy_id", T.StringType())]
)

PERSON_NAMES = T.StructType(
    [T.StructField("firstName", T.StringType()), T.StructField("lastName", T.StringType())]
)

PAIRINGS = T.StructType(
    [
        T.StructField("pairing_id", T.LongType()),
        T.StructField("user_a", T.StringType()),
        T.StructField("user_b", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("paired_at", T.TimestampType()),
    ]
)

RAW_TABLES = {
    "reddit_history": REDDIT_HISTORY,
    "listings": LISTINGS,
    "notifications": NOTIFICATIONS,
    "site_pages": SITE_PAGES,
    "trivia_batches": TRIVIA_BATCHES,
    "articles": ARTICLES,
    "qa_responses": QA_RESPONSES,
    "user_exports": USER_EXPORTS,
    "person_names": PERSON_NAMES,
    "pairings": PAIRINGS,
}

# The canonical question table every source is conformed to.
QUESTION = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("original_topic", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("upvotes", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("created_utc_ts", T.TimestampType()),
        T.StructField("correct_answer", T.StringType()),
        T.StructField("incorrect_answers", T.ArrayType(T.StringType())),
        T.StructField("body", T.StringType()),
    ]
)

# Columns each trusted source job writes, a subset of QUESTION in its order.
REDDIT_TRUSTED_COLUMNS = [
    "source", "subreddit", "topic", "id", "author", "title", "keywords",
    "upvotes", "num_comments", "created_utc_ts", "correct_answer", "incorrect_answers",
]
STACK_EXCHANGE_TRUSTED_COLUMNS = [
    "source", "original_topic", "topic", "id", "author", "title", "keywords",
    "upvotes", "num_comments", "created_utc_ts", "body",
]
TRIVIA_TRUSTED_COLUMNS = REDDIT_TRUSTED_COLUMNS
WIKIPEDIA_TRUSTED_COLUMNS = REDDIT_TRUSTED_COLUMNS

# One post row of a daily listing object.
DAILY_POST = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("upvotes", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("created_utc_ts", T.TimestampType()),
    ]
)

QA_PAIR = T.StructType([T.StructField("q", T.StringType()), T.StructField("a", T.StringType())])

# A generated record: question-answer pairs about one encyclopedia article.
QA_RECORD = T.StructType(
    [
        T.StructField("article_title", T.StringType()),
        T.StructField("article_content", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("qa_pairs", T.ArrayType(QA_PAIR)),
    ]
)
