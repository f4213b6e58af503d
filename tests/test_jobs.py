"""Whole jobs on a small folder of made-up tables, with the rows they must give."""

import datetime as dt
import hashlib
import json
import pathlib
import tempfile

import pytest

from plexus import schemas
from plexus.plans import forum, graph, interests, qa, questions, reports, sources
from plexus.sources import io

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
ARTICLE = "wikipedia_{}_pages.json"


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def post(subreddit, name, title, **more):
    return {"subreddit": subreddit, "data": {"id": name, "author": "ann", "title": title, "score": 5, "created_utc": 60.5, **more}}


def trivia(category, question, answer, wrong):
    return {"type": "multiple", "difficulty": "easy", "category": category, "question": question, "correct_answer": answer, "incorrect_answers": wrong}


def reply(title, category, attempt, response, error=None):
    return {"article_title": title, "category": category, "attempt": attempt, "requested_at": DAY, "response": response, "error": error}


def member(name):
    return {"snapshot_date": DAY.date(), "doc_key": {"id": None, "name": name}, "username": name, "sports": "False", "tech": "False", "video": "False"}


ROWS = {
    "reddit_history": [post("ask", f"q{i}", "quartz lantern") for i in range(3)]
    + [post("AskMen", f"p{i}", "one piece", selftext="One piece!") for i in range(3)]
    + [post("ask", "rare", "unheard words only"), post("ask", "q0", "older copy", score=1), post("cats", "c", "quartz lantern"),
       {"subreddit": "ask", "data": None}],
    "site_pages": [{"site": "movies", "collection_timestamp": None, "items_count": None, "pages": [{"has_more": False, "items": [
        {"question_id": 7, "title": "Which &quot;reel&quot;?", "body": "<p>b</p>", "score": 3, "creation_date": 60, "tags": ["reel", "film"]},
        {"question_id": 7, "title": "lower", "score": 1, "tags": ["gone"]}, {"question_id": 8, "title": None}]}]}],
    "trivia_batches": [{"response_code": 0, "fetched_at": DAY, "results": [
        trivia("Art", "Who painted &quot;Dune&quot; &amp;lt;3?", "Ann &amp; Bo", ["Cy&#039;s", "Di"]),
        trivia("Zoo", "Who painted &quot;Dune&quot; &amp;lt;3?", "Ann", []), trivia("Art", "Unanswered?", None, []), trivia("Art", None, "x", [])]}],
    "articles": [{"source_file": ARTICLE.format(c), "title": t, "content": f"text of {t}"} for c, t in
                 [("film", "A"), ("film", "B"), ("film", "C"), ("sport", "C"), ("sport", "D"), ("tech", "E")]],
    "qa_responses": [
        reply("A", "film", 1, None, "slow"), reply("A", "film", 2, "Q1: Which ferry sank?\nA1: The quiet one\nQ2: Why?\nA2: Salt"),
        reply("D", "sport", 1, "Q1: no answer"), reply("X", "tech", 1, None, "slow"), reply("X", "tech", 2, None, "down"),
    ],
    "user_exports": [member(n) for n in ("ann", "bob", "cyd")],
    "pairings": [{"pairing_id": i, "user_a": a, "user_b": b, "method": "qr", "paired_at": DAY} for i, (a, b) in
                 enumerate([("bob", "ann"), ("ann", "bob"), ("ann", "ann"), ("ann", "who"), ("ann", None)])],
    "person_names": [{"firstName": "Ann", "lastName": "Lee"}],
}


def filled(row, schema):
    """The row with null for every field it leaves out, in nested fields too."""
    if isinstance(row, dict) and hasattr(schema, "fields"):
        return {f.name: filled(row.get(f.name), f.dataType) for f in schema.fields}
    if isinstance(row, list) and hasattr(schema, "elementType"):
        return [filled(r, schema.elementType) for r in row]
    return row


@pytest.fixture(scope="module")
def tables(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in ROWS.items():
        schema = schemas.RAW_TABLES[name]
        spark.createDataFrame([filled(r, schema) for r in rows], schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_forum_questions_keep_three_terms_without_generic_ones(spark, tables):
    found = forum.reddit_exploitation(spark, tables)
    assert found.columns == ["source", "subreddit", "topic", "title", "keywords", "upvotes", "num_comments", "created_utc_ts"]
    assert rows(found, "subreddit", "topic", "title", "keywords", "upvotes") == [
        ("AskMen", "Social & Culture", "one piece", ["piece"], 5)] * 3 + [("ask", "General Chat", "quartz lantern", ["lantern", "quartz", "quartz lantern"], 5)] * 3
    assert {str(r.created_utc_ts) for r in found.select(found.created_utc_ts.cast("string").alias("created_utc_ts")).collect()} == {"1970-01-01 00:01:00"}


def test_trivia_is_decoded_before_copies_are_dropped(spark, tables):
    title = 'Who painted "Dune" &lt;3?'
    found = sources.trivia_trusted(spark, tables)
    assert rows(found, "id", "title", "topic", "correct_answer", "incorrect_answers", "source") == [
        (md5(title), title, "Art", "Ann & Bo", ["Cy's", "Di"], "trivia")]
    assert set(found.first().keywords) <= {"painted", "dune", "lt3", "lt"}


def test_generated_pairs_become_questions(spark, tables):
    assert rows(qa.wikipedia_trusted(spark, tables), "id", "title", "topic", "correct_answer") == sorted([
        (md5("Which ferry sank?"), "Which ferry sank?", "film", "The quiet one"), (md5("Why?"), "Why?", "film", "Salt")])
    assert rows(qa.qa_examples(spark, tables), "category", "article_title")[0] == ("film", "A")


def test_failed_and_rejected_titles_are_queued_again(spark, tables):
    assert rows(qa.qa_requeue(spark, tables), "article_title", "category", "status", "attempts", "last_error") == [
        ("D", "sport", "rejected", 1, None), ("X", "tech", "failed", 2, "down")]


def test_articles_are_picked_up_to_the_quota_and_once(spark, tables):
    assert rows(qa.qa_sampling_quota(spark, tables), "category", "title") == [("film", "B"), ("film", "C"), ("tech", "E")]
    few = rows(qa.qa_sampling_quota(spark, tables, quota=2), "category", "title")
    assert [c for c, _ in few].count("film") == 1 and few == rows(qa.qa_sampling_quota(spark, tables, quota=2), "category", "title")


def test_counts_and_pool_of_all_questions(spark, tables):
    found = {r.source: r.questions for r in questions.question_counts(spark, tables).collect()}
    assert found == {"reddit": 6, "stack_exchange": 1, "trivia": 1, "wikipedia": 2, None: 10}
    by_topic = {(r.source, r.topic): r.questions for r in questions.topic_counts(spark, tables).collect()}
    assert by_topic == {("reddit", "General Chat"): 3, ("reddit", "Social & Culture"): 3, ("stack_exchange", "Film"): 1, ("trivia", "Art"): 1, ("wikipedia", "film"): 2}
    pool = rows(questions.topic_keyword_pairs(spark, tables), "topic", "keyword")
    assert [p for p in pool if p[0] in ("Film", "General Chat")] == [
        ("Film", "film"), ("Film", "reel"), ("General Chat", "lantern"), ("General Chat", "quartz"), ("General Chat", "quartz lantern")]


def test_users_of_a_small_pool_are_interested_in_all_of_it(spark, tables):
    pool = rows(questions.topic_keyword_pairs(spark, tables), "topic", "keyword")
    topics, keywords = sorted({t for t, _ in pool}), sorted({k for _, k in pool})
    profiles = rows(interests.user_profiles(spark, tables), "user_id", "name", "topics", "keywords")
    assert profiles == sorted((md5(n), n, topics, keywords) for n in ("ann", "bob", "cyd"))
    assert rows(interests.shared_interests(spark, tables), "user_a", "user_b", "pairings", "shared_topics", "shared_keywords", "topic_overlap", "keyword_overlap") == [
        ("ann", "bob", 2, topics, keywords, 1.0, 1.0)]
    assert rows(graph.topic_popularity(spark, tables), "topic", "users") == [(t, 3) for t in topics]


def test_matched_questions_hold_most_shared_keywords(spark, tables):
    found = [(r["rank"], r.title, r.matched) for r in graph.match_questions(spark, tables, k=4).orderBy("rank").collect()]
    assert found[:3] == [(i, "quartz lantern", 3) for i in (1, 2, 3)] and len(found) == 4 and found[3][2] <= 3


def test_an_access_request_gets_every_record_once_for_each_user(spark, tables, scratch):
    found = interests.user_data_export(spark, tables, f"{scratch}/export").collect()
    records = [(r.user_id, r.dataset, json.loads(r.record)) for r in found]
    met = {name: sorted(rec["pairing_id"] for who, kind, rec in records if who == md5(name) and kind == "pairings") for name in ("ann", "bob", "cyd")}
    assert met == {"ann": [0, 1, 2, 3, 4], "bob": [0, 1], "cyd": []}
    own = [rec for who, kind, rec in records if who == md5("cyd") and kind == "user_exports"]
    assert own == [{"snapshot_date": "2025-03-01", "doc_key": {"name": "cyd"}, "username": "cyd", "sports": "False", "tech": "False", "video": "False"}]
    assert {rec["paired_at"] for _, kind, rec in records if kind == "pairings"} == {"2025-03-01T00:00:00.000000Z"}
    assert sum(kind == "user_topic_keywords" for _, kind, _ in records) == 3 * 5
    assert len(list(pathlib.Path(f"{scratch}/export").glob("user_id=*"))) == 3


def test_reports_describe_the_written_tables(spark, tables, scratch):
    report = {(r.table, r.section, r.item): r.value for r in reports.trusted_readback_report(spark, tables).collect()}
    assert report["reddit", "rows", "total"] == "6" and report["stack_exchange", "site", "movies"] == "1"
    assert report["reddit", "topic", "General Chat"] == "3" and ("reddit", "sample", "p0") in report
    catalog = {(r.source, r.zone): (r.location, r.records, r.quality) for r in reports.dataset_catalog(spark, tables, root="lake", out=f"{scratch}/catalog").collect()}
    assert catalog["reddit", "trusted"][1] == 6 and catalog["wikipedia", "trusted"] == ("lake/trusted/wikipedia", 2, 100)
    assert list(pathlib.Path(f"{scratch}/catalog").glob("*.json"))


def test_writers_keep_values_as_they_are(spark, scratch):
    made = spark.createDataFrame([(1, ' a "b", c '), (2, "x\ny"), (3, None)], "n int, text string")
    io.write_csv(made, f"{scratch}/csv")
    assert rows(io.read_csv(spark, f"{scratch}/csv", made.schema), "n", "text")[:2] == [(1, ' a "b", c '), (2, "x\ny")]
    io.write_json(made, f"{scratch}/json")
    assert spark.read.schema(made.schema).json(f"{scratch}/json").exceptAll(made).isEmpty()
    for n in (2, 1):
        assert io.publish_table(made.limit(n), "made_up_rows", f"{scratch}/table").count() == n
    assert spark.table("made_up_rows").count() == 1
