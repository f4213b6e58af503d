"""Quarantined questions against the cleaning counts, and answer evidence against a plain search."""

import re
from collections import Counter

from plexus.functions import text as tx
from plexus.operators import evidence, rejects
from plexus.plans import questions

ARTICLE = "The ferry sank in 1904. Nobody drowned!\nThe captain, Ida Moor, kept  her licence.\r\nIt was. A FERRY sank again"


def slow_sentences(text):
    pieces = [p.strip(" \t\n\x0b\f\r") for p in re.split(r"[\n\r]|(?<=[.!?])(?=[ \t\n\x0b\f\r])", text or "")]
    stop = set(tx.default_stop_words())
    worded = [(p, set(re.sub(r"[^a-zA-Z0-9 \t\n\x0b\f\r]", "", p).lower().split()) - stop) for p in pieces]
    return [(p, words) for p, words in worded if words]


def test_evidence_equals_a_plain_search(spark):
    # Made-up answers: copied, reworded, without support, without words, and null.
    answers = ["The ferry sank in 1904. Ida Moor kept the ferry.", "NOBODY drowned; the Ferry sank!", "Zebras? Yes.It was. ", "...", "", None]
    records = [("a", ARTICLE, answers), ("b", None, answers), ("c", "", answers[:1]), ("d", ARTICLE * 200, answers[:2]), ("e", ARTICLE, [])]
    table = spark.createDataFrame(
        [(t, c, [("q", a) for a in some]) for t, c, some in records],
        "article_title string, article_content string, qa_pairs array<struct<q:string,a:string>>")
    expected = set()
    for title, content, some in records:
        for position, answer in enumerate(some, 1):
            for number, (claim, words) in enumerate(slow_sentences(answer), 1):
                best = max(slow_sentences(content), key=lambda s: len(words & s[1]), default=("", set()))
                shared = len(words & best[1])
                expected.add((title, position, number, claim, best[0] if shared else None, shared / len(words)))
    found = [tuple(r) for r in evidence.answer_evidence(table).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert ("a", 1, 1, "The ferry sank in 1904.", "The ferry sank in 1904.", 1.0) in expected


def test_each_dropped_item_has_its_first_reason(spark):
    posts = rejects.numbered(spark.createDataFrame(
        [("AskReddit", "1", "ann", "t"), ("AskReddit", "1", "bob", "t"), ("nowhere", None, None, None), ("AskReddit", "2", None, "t"), ("AskReddit", "3", "cy", "t")],
        "subreddit string, id string, author string, title string"))
    cleaned = posts.where("author IN ('ann', 'cy')").select("id", "_row")
    found = rejects.rejected_posts(posts, cleaned, spark.createDataFrame([("1",)], "id string")).collect()
    assert sorted((r.origin, r.id or "", r.reason) for r in found) == [
        ("AskReddit", "1", "duplicate"), ("AskReddit", "2", "incomplete"), ("AskReddit", "3", "no_keywords"), ("nowhere", "", "unmapped")]
    assert {r.item for r in found if r.id == "2"} == {'{"subreddit":"AskReddit","id":"2","author":null,"title":"t"}'}

    items = spark.createDataFrame(
        [("s", 1, "low", 1), ("s", 1, "high", 2), ("s", 1, "high", 2), ("s", 2, None, 1), ("t", 1, "other site", 1)],
        "site string, question_id long, title string, score long")
    for name, kind in (("body", "string"), ("author", "string"), ("answer_count", "long"), ("creation_date", "long"), ("tags", "array<string>")):
        items = items.selectExpr("*", f"cast(NULL AS {kind}) AS {name}")
    found = rejects.rejected_site_items(rejects.numbered(items)).collect()
    assert Counter((r.id, r.title, r.reason) for r in found) == Counter([("1", "low", "duplicate"), ("1", "high", "duplicate"), ("2", None, "incomplete")])


def test_every_loss_in_the_cleaning_counts_is_explained(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = Counter((r.source, r.reason) for r in questions.rejected_questions(spark, tables).collect())
    for source, read, filtered, deduped, written in map(tuple, questions.cleaning_counts(spark, tables).collect()):
        if source != "wikipedia":
            assert found[source, "unmapped"] + found[source, "incomplete"] == read - filtered
            assert found[source, "duplicate"] == filtered - deduped
            assert found[source, "no_keywords"] == deduped - written
