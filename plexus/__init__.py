"""plexus: a Spark-native pipeline for question corpora and user interests.

Raw forum listings, Q&A-site pages, trivia batches and generated encyclopedia
Q&A become one canonical question table with keywords; users get interest
profiles; a property graph of questions, keywords, topics and users feeds
similarity, community detection and question matching for pairs of users.
"""
