"""Generated Q&A about encyclopedia articles: parse, restore, sample, prompt, generate.

Response parsing is a left fold over the response's lines inside each row
(``aggregate`` with a small state struct), so it needs no shuffle. Sampling
uses a seeded MD5 sort key: the same inputs and seed pick the same rows on
every run and on every cluster size.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plexus import schemas
from plexus.functions import text as tx
from plexus.functions.exprs import let
from plexus.functions.topics import ARTICLE_CATEGORIES


def article_category(source_file: Column) -> Column:
    """The word between ``wikipedia_`` and ``_pages.json`` of a category file name."""
    return F.nullif(F.regexp_extract(source_file, r"wikipedia_(.+)_pages\.json", 1), F.lit(""))


def seeded_key(seed: str, *cols: Column) -> Column:
    """Repeatable pseudo-random sort key from a seed and some columns."""
    return F.md5(F.concat_ws("\u0001", F.lit(seed), *[c.cast("string") for c in cols]))


def parse_response(response: Column) -> Column:
    """Parse ``Qn:`` / ``An:`` lines into ``struct<accepted, qa_pairs>``.

    A stripped line starting with ``Q`` and holding a colon is a question (its
    text after the first colon, even if empty); otherwise a line starting with
    ``A`` and holding a colon answers the current question if that is not
    empty. Any other line is ignored. The response is accepted only when there
    are as many answers as questions and more than zero.
    """
    empty = F.array().cast("array<string>")
    start = F.struct(empty.alias("q"), empty.alias("a"), F.lit(None).cast("string").alias("cur"))

    def step(state: Column, raw_line: Column) -> Column:
        return let(tx.strip_text(raw_line), lambda line: let(
            tx.strip_text(F.substring(line, F.instr(line, ":") + 1, 1 << 30)),
            lambda text: _advance(state, line, text),
        ))

    def _advance(state: Column, line: Column, text: Column) -> Column:
        has_colon = F.instr(line, ":") > 0
        is_q = line.startswith("Q") & has_colon
        is_a = line.startswith("A") & has_colon & state["cur"].isNotNull() & (state["cur"] != "")
        return (
            F.when(is_q, F.struct(F.concat(state["q"], F.array(text)).alias("q"), state["a"].alias("a"),
                                  text.alias("cur")))
            .when(is_a, F.struct(state["q"].alias("q"), F.concat(state["a"], F.array(text)).alias("a"),
                                 F.lit(None).cast("string").alias("cur")))
            .otherwise(state)
        )

    def finish(state: Column) -> Column:
        n = F.size(state["q"])
        ok = (n == F.size(state["a"])) & (n > 0)
        pairs = F.transform(state["q"], lambda q, i: F.struct(q.alias("q"), F.get(state["a"], i).alias("a")))
        return F.struct(
            ok.alias("accepted"),
            F.when(ok, pairs).otherwise(F.array().cast(T.ArrayType(schemas.QA_PAIR))).alias("qa_pairs"),
        )

    lines = F.split(response, "\n")
    return F.aggregate(lines, start, step, finish)


def latest_responses(responses: DataFrame) -> DataFrame:
    """Per article title: attempts, the latest row, and the latest non-null response.

    One aggregate with ``max_by`` on ``(attempt, requested_at)``, partially
    aggregated before the shuffle.
    """
    order = F.struct("attempt", "requested_at")
    return responses.groupBy("article_title").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("category", "error"), order).alias("latest"),
        F.max_by(F.struct("category", "response"), F.when(F.col("response").isNotNull(), order))
        .alias("answered"),
    )


def qa_records(responses: DataFrame, articles: DataFrame) -> DataFrame:
    """Parsed records ``(article_title, article_content, category, qa_pairs)``.

    The latest non-null response of each title is parsed; rejected or missing
    responses give no record. Content comes from the article of the same title
    in the first category file (film, sport, tech), the smallest if it repeats.
    """
    latest = latest_responses(responses).where(F.col("answered").isNotNull())
    parsed = latest.select(
        "article_title",
        F.col("answered.category").alias("category"),
        parse_response(F.col("answered.response")).alias("parsed"),
    ).where(F.col("parsed.accepted"))
    # Only articles with an answer are grouped, so the other texts stay where they are.
    answered = responses.where(F.col("response").isNotNull()).select(F.col("article_title").alias("title"))
    contents = article_contents(articles.join(answered, "title", "left_semi"))
    return parsed.join(contents, parsed["article_title"] == F.col("title"), "left").select(
        "article_title",
        F.col("content").alias("article_content"),
        "category",
        F.col("parsed.qa_pairs").alias("qa_pairs"),
    )


def article_contents(articles: DataFrame) -> DataFrame:
    """``(title, content)``: one content per title, by category order then smallest."""
    rank = F.coalesce(
        F.array_position(F.array(*[F.lit(c) for c in ARTICLE_CATEGORIES]), article_category(F.col("source_file"))),
        F.lit(len(ARTICLE_CATEGORIES) + 1),
    )
    return articles.groupBy("title").agg(
        F.min_by(F.col("content"), F.struct(rank, F.col("content").isNull(), F.col("content"))).alias("content")
    )


def with_preview(df: DataFrame, col: str, n: int = 500) -> DataFrame:
    """Replace ``col`` with its first ``n`` characters plus ``...``."""
    return df.withColumn(col, F.concat(F.substring(F.col(col), 1, n), F.lit("...")))


def restore_content(records: DataFrame, articles: DataFrame) -> DataFrame:
    """Swap a preview ending in ``...`` for the full article text; adds ``restored``."""
    shortened = records.where(F.col("article_content").endswith("...")).select(F.col("article_title").alias("title"))
    full = article_contents(articles.join(shortened, "title", "left_semi")).withColumnRenamed("content", "_full")
    joined = records.join(full, records["article_title"] == full["title"], "left")
    restored = F.col("article_content").endswith("...") & F.col("_full").isNotNull()
    return joined.select(
        *[F.when(restored, F.col("_full")).otherwise(F.col(c)).alias(c) if c == "article_content" else F.col(c)
          for c in records.columns],
        restored.alias("restored"),
    )


def ledger_titles(responses: DataFrame) -> DataFrame:
    """Every attempted title, whatever its outcome."""
    return responses.select(F.col("article_title").alias("title")).distinct()


def resume_queue(articles: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct ``(category, title)`` of articles whose title the ledger lacks."""
    pending = articles.select(article_category(F.col("source_file")).alias("category"), "title").distinct()
    return pending.join(ledger_titles(responses), "title", "left_anti").select("category", "title")


def sampling_quota(articles: DataFrame, responses: DataFrame, quota: int = 500,
                   seed: str = "qa-sampling") -> DataFrame:
    """Per category, enough unprocessed articles to reach ``quota`` attempted titles.

    Categories are served in order and a title picked for one is not offered
    to the next. Each category's picks are at most ``quota`` rows, so the
    exclusion of earlier picks is a join against a table of bounded size.
    """
    queue = resume_queue(articles, responses)
    attempted = ledger_titles(responses)
    cat_titles = articles.select(article_category(F.col("source_file")).alias("category"), "title").distinct()
    done = cat_titles.join(attempted, "title", "left_semi").groupBy("category").agg(
        F.count(F.lit(1)).alias("done")
    )
    picks: DataFrame | None = None
    for category in ARTICLE_CATEGORIES:
        cands = queue.where(F.col("category") == category)
        if picks is not None:
            cands = cands.join(F.broadcast(picks.select("title")), "title", "left_anti")
        done_c = done.where(F.col("category") == category).select(F.max("done")).scalar()
        need = F.greatest(F.lit(0), F.lit(quota) - F.coalesce(done_c, F.lit(0)))
        order = Window.partitionBy("category").orderBy(seeded_key(seed, F.col("category"), F.col("title")), "title")
        chosen = (
            cands.withColumn("_r", F.row_number().over(order))
            .where(F.col("_r") <= quota)
            .where(F.col("_r") <= need)
            .select("category", "title")
        )
        picks = chosen if picks is None else picks.unionByName(chosen)
    return picks


def build_prompts(picks: DataFrame, articles: DataFrame, pairs: int = 2, max_chars: int = 3000) -> DataFrame:
    """One prompt per picked article from its category, title, pair count and excerpt."""
    contents = articles.select(
        article_category(F.col("source_file")).alias("category"), "title", "content"
    ).join(picks, ["category", "title"], "left_semi").groupBy("category", "title").agg(
        F.min_by(F.col("content"), F.struct(F.col("content").isNull(), F.col("content"))).alias("content")
    )
    joined = picks.join(contents, ["category", "title"], "left")
    excerpt = F.coalesce(F.substring(F.col("content"), 1, max_chars), F.lit(""))
    prompt = F.format_string(
        "You write quiz questions about %s articles.\n"
        "Article title: %s\n"
        "Write exactly %d question-answer pairs about the article below. Put each question on "
        "its own line as 'Qn: <question>' and its answer on the next line as 'An: <answer>', "
        "numbering from 1.\n"
        "Article text:\n%s",
        F.col("category"), F.col("title"), F.lit(pairs), F.col("excerpt"),
    )
    return joined.select("category", "title", F.lit(pairs).cast("int").alias("pairs"), excerpt.alias("excerpt")) \
        .withColumn("prompt", prompt)


GENERATION_SCHEMA = T.StructType(
    [
        T.StructField("article_title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("response", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def generate(prompts: DataFrame, model_fn: Callable[[str], str], retries: int = 5,
             backoff_seconds: float = 1.0, in_flight: int = 8) -> DataFrame:
    """Call ``model_fn`` once per prompt inside the executors, retrying failures.

    Each task keeps up to ``in_flight`` prompts going in threads of its own, so
    one that waits does not hold up the others; ``model_fn`` must allow that.
    After a failed call its thread waits ``backoff_seconds * 2**attempt`` and
    tries again; after ``retries`` failed attempts the response is null and the
    last error is kept. One ledger row per prompt records the outcome. The
    prompts are dealt over all shuffle partitions, since the calls are slow.
    """

    def answer(title: str, category: str, prompt: str) -> tuple:
        response, error, attempt = None, None, 0
        for attempt in range(1, retries + 1):
            try:
                response, error = model_fn(prompt), None
                break
            except Exception as exc:  # the model call may fail in any way
                error = f"{type(exc).__name__}: {exc}"
                if attempt < retries:
                    time.sleep(backoff_seconds * (2 ** attempt))
        return title, category, attempt, pd.Timestamp.now(tz="UTC"), response, error

    def call_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(in_flight) as pool:
            for batch in batches:
                rows = list(pool.map(answer, batch["title"], batch["category"], batch["prompt"]))
                yield pd.DataFrame(rows, columns=GENERATION_SCHEMA.fieldNames())

    partitions = int(prompts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = prompts.select("title", "category", "prompt").repartition(partitions, "category", "title")
    return dealt.mapInPandas(call_batches, GENERATION_SCHEMA)
