"""How the vocabulary of sources of one language differs.

The corpus is indexed in a single pass. Each task counts terms in memory and,
whenever its block of postings is full, spills it as a run in term order. Runs
are dealt to shards by a hash of the term; Spark's sorter merges the runs of a
shard with a heap, and a streaming pass adds up equal postings. Sources are then
compared by smoothed frequencies. Nearly all terms are missing from one source
or the other, where the difference follows from a few sums; only terms that two
sources share need a correction, and those are streamed from the index.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plexus.session import materialize

#: Postings that a task holds before it spills them.
BLOCK_POSTINGS = 1_000_000
#: Pair corrections that a task holds before it adds them up or hands them on.
HELD_CORRECTIONS = 2_000_000
#: Rows of a spilled record batch.
RUN_ROWS = 50_000
#: Tasks that may share the comparisons of one language.
PAIR_SALTS = 16

_POSTINGS = "lang string, term string, source string, n long, n_docs long"
# ASCII capitals become small letters; every other ASCII sign parts terms. Bytes of other letters stay.
_TERMS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters and of any character beyond ASCII."""
    return text.encode().translate(_TERMS).split()


def _index(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    counts: defaultdict[tuple, Counter] = defaultdict(Counter)
    in_docs: defaultdict[tuple, Counter] = defaultdict(Counter)
    held = 0

    def run() -> Iterator[pa.RecordBatch]:
        rows = sorted((lang, term, source, n) for (lang, source), own in counts.items() for term, n in own.items())
        for start in range(0, len(rows), RUN_ROWS):
            langs, terms, sources, n = zip(*rows[start : start + RUN_ROWS], strict=True)
            docs = [in_docs[key][t] for *key, t in zip(langs, sources, terms, strict=True) for key in [tuple(key)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(sources, pa.string()),
                 pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
                ["lang", "term", "source", "n", "n_docs"],
            )

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            terms, own = terms_of(text), counts[lang, source]
            before = len(own)
            own.update(terms)
            own[b""] += 0  # shows that the source exists, even without terms
            in_docs[lang, source].update(set(terms))
            held += len(own) - before
            if held >= limit:
                yield from run()
                counts.clear()
                in_docs.clear()
                held = 0
    yield from run()


def _merge(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Add up the sorted postings of a shard and pass on the terms found in enough documents."""

    def kept(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        starts = _starts(table, "lang", "term")
        docs, total = (np.add.reduceat(table[c].to_numpy(), starts) for c in ("n_docs", "n"))
        sizes = np.diff(np.r_[starts, len(table)])
        table = table.drop(["n_docs"]).append_column("lang_n", pa.array(np.repeat(total, sizes)))
        wanted = pc.or_(pa.array(np.repeat(docs >= min_docs, sizes)), pc.equal(table["term"], ""))
        yield from table.filter(wanted).combine_chunks().to_batches()

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not len(table):
            continue
        starts = _starts(table, "lang", "term", "source")
        sums = [pa.array(np.add.reduceat(table[c].to_numpy(), starts)) for c in ("n", "n_docs")]
        table = pa.table([*(table[c].take(starts) for c in ("lang", "term", "source")), *sums], table.column_names)
        last = int(_starts(table, "lang", "term")[-1])
        yield from kept(table.slice(0, last))
        rest = table.slice(last)
    if rest is not None:
        yield from kept(rest)


def _starts(table: pa.Table, *columns: str) -> np.ndarray:
    """Rows that differ from the row before in one of the columns."""
    changed = np.zeros(len(table), bool)
    changed[:1] = True
    for column in map(table.column, columns):
        changed[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(table) - 1)).to_numpy()
    return np.flatnonzero(changed)


def term_frequencies(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 30,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """How often each source of each language uses each term, as ``lang``, ``term``, ``source``, ``n`` and ``lang_n``.

    ``lang_n`` counts the term in all sources of the language. A term is left out
    unless ``min_docs`` documents of the language hold it. Each source has one
    more row, with an empty term and ``n`` 0, so a source without terms is
    there too. Nulls count as empty strings.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))]
    runs = docs.select(*columns).mapInArrow(lambda batches: _index(batches, block_postings), _POSTINGS)
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return shards.mapInArrow(lambda batches: _merge(batches, min_docs), "lang string, term string, source string, n long, lang_n long")


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum over shared terms, per pair of sources, of what the sums for one source alone get wrong."""
    keys: dict[str, list[np.ndarray]] = defaultdict(list)
    values: dict[str, list[np.ndarray]] = defaultdict(list)
    held = 0

    def add_up() -> int:
        for lang in keys:
            own, at = np.unique(np.concatenate(keys[lang]), return_inverse=True)
            total = np.zeros(len(own), np.int64)
            np.add.at(total, at, np.concatenate(values[lang]))
            keys[lang], values[lang] = [own], [total]
        return sum(len(k[0]) for k in keys.values())

    def rows() -> Iterator[pa.RecordBatch]:
        for lang in keys:
            pairs = keys[lang][0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(pairs), pa.string()), pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(values[lang][0])],
                ["lang", "a", "b", "correction"],
            )
        keys.clear()
        values.clear()

    for batch in batches:
        for lang, number, p, base in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            number, p, base = (np.array(x, np.int64) for x in (number, p, base))
            step = max(1, HELD_CORRECTIONS // len(p))
            for start in range(0, len(p), step):
                i, j = np.nonzero(number[start : start + step, None] < number[None, :])
                i += start
                keys[lang].append(number[i] << 32 | number[j])
                values[lang].append(abs(p[i] - p[j]) - abs(p[i] - base[j]) - abs(base[i] - p[j]) + abs(base[i] - base[j]))
                held += len(i)
                if held >= HELD_CORRECTIONS:
                    held = add_up()
                    if held >= HELD_CORRECTIONS // 2:
                        yield from rows()
                        held = 0
    add_up()
    yield from rows()


def _share(n: str, total: str) -> str:
    """Smoothed frequency of a term in billionths, from 1; exact for any count."""
    return f"1 + (cast({n} + 5 as decimal(20, 0)) * 1000000000) div nullif({total} + 5 * terms, 0)"


def audit_sources(docs: DataFrame, *, top_terms: int = 50, **columns: str | int) -> DataFrame:
    """How far each two sources of a language differ, and which terms each source uses most beyond its language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    part ``pair`` the item is another source of the language and the value the
    summed difference of all term frequencies, in billionths; every source is
    listed. In part ``term`` the item is a term and the value how far its
    frequency exceeds that in the whole language; the first ``top_terms`` are
    listed. Ranks start at 1 with the highest value; ties go to the item that
    sorts first. Other arguments are those of ``term_frequencies``. Nulls count
    as empty strings, repeated rows count each time, and other columns have no
    effect. Languages without common terms have pairs of value 0; an empty
    table gives an empty result.
    """
    found = materialize(term_frequencies(docs, **columns), "term-frequencies")
    terms = found.where("term != ''")
    of_lang = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.countDistinct("term").alias("terms"))
    of_source = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        found.where("term = ''").select("lang", "source")
        .join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
        .fillna(0, ["total", "lang_total", "terms"])
        .withColumn("base", F.expr(_share("0", "total")))
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long"))
    )
    sources = materialize(sources, "sources")
    shares = terms.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "number", "base", F.expr(_share("n", "total")).alias("p"), F.expr(_share("lang_n", "lang_total")).alias("q")
    )
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    distinctive = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("p - q").alias("value"))

    shared = shares.groupBy("lang", "term").agg(*[F.collect_list(c).alias(c) for c in ("number", "p", "base")]).drop("term")
    corrections = (
        shared.where("size(p) > 1").mapInArrow(_corrections, "lang string, a long, b long, correction long")
        .groupBy("lang", "a", "b").agg(F.sum("correction").alias("correction"))
    )
    # What a source's terms add where the other source has none of them: sums, and the few shares below the other's base.
    highest = F.broadcast(sources.groupBy("lang").agg(F.max("base").alias("highest")))
    sums = shares.groupBy("lang", "source").agg(F.count("*").alias("k"), F.sum("p").alias("sum_p"))
    low = (
        shares.join(highest, "lang").where("p < highest").groupBy("lang", "source", "p").agg(F.count("*").alias("k"))
        .groupBy("lang", "source").agg(F.collect_list(F.struct("p", "k")).alias("low"))
    )
    sides = sources.join(sums, ["lang", "source"], "left").join(low, ["lang", "source"], "left").select(
        "lang", "source", "terms", "number", F.coalesce("base", F.lit(0)).alias("base"), F.coalesce("k", F.lit(0)).alias("k"),
        F.coalesce("sum_p", F.lit(0)).alias("sum_p"), F.coalesce("low", F.array().cast("array<struct<p: bigint, k: bigint>>")).alias("low"),
    )
    alone = lambda own, other: (
        f"{own}.sum_p - {own}.k * {other}.base - {own}.k * abs({own}.base - {other}.base)"
        f" + 2 * aggregate({own}.low, 0L, (s, x) -> s + if(x.p < {other}.base, x.k * ({other}.base - x.p), 0L))"
    )
    one = sides.withColumn("salt", F.pmod("number", F.lit(PAIR_SALTS))).alias("g")
    other = sides.withColumn("salt", F.explode(F.expr(f"sequence(0L, {PAIR_SALTS - 1}L)"))).alias("h")
    pairs = one.join(other, F.expr("g.lang = h.lang AND g.salt = h.salt AND g.number != h.number")).select(
        "g.lang", "g.source", F.col("h.source").alias("item"), F.expr("least(g.number, h.number)").alias("a"),
        F.expr("greatest(g.number, h.number)").alias("b"),
        F.expr(f"g.terms * abs(g.base - h.base) + {alone('g', 'h')} + {alone('h', 'g')}").alias("sums"),
    )
    pairs = pairs.join(corrections, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.expr("sums + coalesce(correction, 0)").alias("value")
    )
    return ranked(pairs).unionByName(ranked(distinctive).where(F.col("rank") <= top_terms))
