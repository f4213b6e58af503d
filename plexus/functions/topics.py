"""Topic maps of the question sources.

Forum subreddits and Q&A sites are mapped to the app's topics; anything not
listed (matched case-sensitively) becomes ``Other``.
"""

# Subreddit -> topic for the fourteen forum listings that are collected.
SUBREDDIT_TOPICS = {
    "AskReddit": "General Chat",
    "DoesAnybodyElse": "General Chat",
    "questions": "General Chat",
    "ask": "General Chat",
    "TrueAskReddit": "General Chat",
    "NoStupidQuestions": "Advice & Life",
    "ExplainLikeImFive": "Science",
    "askscience": "Science",
    "AskHistorians": "History",
    "AskMen": "Social & Culture",
    "AskWomen": "Social & Culture",
    "Ask_Politics": "Social & Culture",
    "AskScienceFiction": "Entertainment & Fiction",
    "AskEngineers": "Engineering",
}

# Q&A site -> topic.
SITE_TOPICS = {
    "stackoverflow": "Tech",
    "softwareengineering": "Tech",
    "superuser": "Tech",
    "askubuntu": "Tech",
    "movies": "Film",
    "gaming": "Film",
    "worldbuilding": "Film",
}

DEFAULT_TOPIC = "Other"

# Article categories in the order that decides which file wins a shared title.
ARTICLE_CATEGORIES = ["film", "sport", "tech"]
