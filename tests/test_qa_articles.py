import datetime as dt
import time

from plexus import schemas
from plexus.operators import qa

ARTICLES = [("wikipedia_film_pages.json", "A", "film text"), ("wikipedia_tech_pages.json", "A", "tech text"), ("wikipedia_sport_pages.json", "B", None)]


def test_records_take_the_first_category_s_text_and_keep_titles_without_article(spark):
    # Made-up responses: two that parse, one that doesn't.
    rows = [("A", "Q1: Who?\nA1: Ann"), ("B", "Q1: Who?"), ("C", "Q1: What?\nA1: Ink")]
    responses = spark.createDataFrame([
        {"article_title": t, "category": "tech", "attempt": 1, "requested_at": dt.datetime(2025, 1, 1), "response": r} for t, r in rows
    ], schemas.RAW_TABLES["qa_responses"])
    articles = spark.createDataFrame([{"source_file": f, "title": t, "content": c} for f, t, c in ARTICLES], schemas.RAW_TABLES["articles"])
    records = qa.qa_records(responses, articles)
    assert {(r.article_title, r.article_content, r.qa_pairs[0].a) for r in records.collect()} == {("A", "film text", "Ann"), ("C", None, "Ink")}

    restored = qa.restore_content(qa.with_preview(records, "article_content", 4), articles)
    assert {(r.article_title, r.article_content, r.restored) for r in restored.collect() if r.article_content} == {("A", "film text", True)}


def test_prompts_hold_the_picked_article(spark):
    picks = spark.createDataFrame([("tech", "A"), ("sport", "B")], "category string, title string")
    articles = spark.createDataFrame([{"source_file": f, "title": t, "content": c} for f, t, c in ARTICLES], schemas.RAW_TABLES["articles"])
    assert {r.title: r.excerpt for r in qa.build_prompts(picks, articles).collect()} == {"A": "tech text", "B": ""}


def slow_model():
    """A stand-in for a language model: slow, failing once on some prompts and always on one."""
    failed = set()

    def answer(prompt):
        time.sleep(0.1)
        if prompt == "p0" or (int(prompt[1:]) % 5 == 1 and prompt not in failed):
            failed.add(prompt)
            raise TimeoutError(prompt)
        return prompt.upper()

    return answer


def test_calls_in_flight_save_time_and_give_the_same_ledger(spark):
    prompts = spark.createDataFrame([(f"t{i}", "film", f"p{i}") for i in range(120)], "title string, category string, prompt string")
    taken, ledgers = [], []
    for in_flight in (2, 1, 16):  # the first run only warms up
        start = time.monotonic()
        rows = qa.generate(prompts, slow_model(), retries=3, backoff_seconds=0.01, in_flight=in_flight).collect()
        taken.append(time.monotonic() - start)
        ledgers.append(sorted((r.article_title, r.attempt, r.response or "", r.error or "") for r in rows))
    assert ledgers[0] == ledgers[1] == ledgers[2]
    assert ledgers[0][:3] == [("t0", 3, "", "TimeoutError: p0"), ("t1", 2, "P1", ""), ("t10", 1, "P10", "")]
    assert taken[2] < taken[1] - 1
