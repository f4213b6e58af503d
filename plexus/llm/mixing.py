"""Interleaving sources in proportion to target weights.

The mix is a sequence of slots that each take one block of documents. With
weight ``w``, the k-th block of a source (from 0) is released at slot
``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``. Giving each slot to
the released block that is due first keeps every source within one block of
its target at any point of the mix.

The slots are planned in ranges, all at once. How many blocks each source gave
before a range is only known once the range before it is planned, so it is
guessed first: those due first were given. Ranges that start from a wrong guess
are planned again from where the range before them ended, until all fit
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plexus.session import Rounds, materialize

#: Name under which documents without a source are mixed.
NO_SOURCE = "(none)"
#: A source's rows are numbered in parts of about so many rows, so that a large source takes many tasks.
ROWS_PER_PART = 5_000
#: Blocks of one source whose slots are stored in one row.
RUN_BLOCKS = 4096
#: Slots that are planned together.
RANGE_SLOTS = 1024
#: Weights are taken as whole shares of this.
WHOLE = 10**9


def _bound(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and calls it ``name`` in ``body``."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _next_block(given: str, share: str, slot: str) -> str:
    """SQL for when a source's next block is due and which source ``i`` it is, or null if it isn't released before ``slot``."""
    return f"if({given} * total < {slot} * {share}, struct((({given} + 1) * total + {share} - 1) div {share} AS due, i, {given} AS k), NULL)"


#: Blocks that each source gave before slot ``first``, if those due first were given.
_GUESS = _bound(
    "transform(shares, s -> first * s div total)", "least", _bound(
        f"transform(least, (k, i) -> {_next_block('k', 'shares[i]', 'first')})", "next", _bound(
            "get(array_sort(filter(next, x -> x IS NOT NULL)), cast(first - aggregate(least, 0L, (n, k) -> n + k) AS int) - 1)", "last",
            "transform(least, (k, i) -> if(next[i] <= last, k + 1, k))")))
#: Gives each slot from ``first`` to ``last`` to the released block that is due first.
_PLAN = f"""aggregate(
    sequence(first, last), struct(start AS given, cast(array() AS array<struct<i: int, k: bigint>>) AS blocks),
    (done, slot) -> {_bound(
        f"array_min(transform(done.given, (k, i) -> {_next_block('k', 'shares[i]', '(slot + 1)')}))", "b",
        "struct(transform(done.given, (k, i) -> if(i = b.i, k + 1, k)) AS given, array_append(done.blocks, struct(b.i AS i, b.k AS k)) AS blocks)")}
)"""


def plan_mix(sizes: DataFrame, block_rows: int, range_slots: int = RANGE_SLOTS) -> DataFrame:
    """The slots of each source's blocks, in runs of ``RUN_BLOCKS``, with the number of blocks it gives in all.

    ``sizes`` has ``name``, ``rows`` and ``weight``. The mix is just long enough
    for every row of every source; a source that runs out before the others
    starts again from its first row. The work is the number of slots times that
    of sources, spread over the ranges.
    """
    sources = sizes.select("name", F.ceil(F.col("rows") / block_rows).alias("blocks"), "weight")
    listed = (
        sources.agg(F.array_sort(F.collect_list(F.struct("name", "blocks", "weight"))).alias("sources"))
        .withColumn("weights", F.expr("aggregate(sources, 0D, (t, s) -> t + s.weight)"))
        .withColumn("shares", F.expr(f"transform(sources, s -> greatest(1L, cast(round(s.weight / weights * {WHOLE}) AS bigint)))"))
        .withColumn("total", F.expr("aggregate(shares, 0L, (t, s) -> t + s)"))
        .withColumn("slots", F.expr("array_max(zip_with(sources, shares, (s, share) -> (s.blocks * total + share - 1) div share))"))
    )
    listed = materialize(listed, "mix-sources")
    ranges = (
        listed.select("shares", "total", "slots", F.explode(F.expr(f"sequence(0L, (slots - 1) div {range_slots})")).alias("range"))
        .repartition("range")
        .selectExpr("range", "shares", "total", f"range * {range_slots} AS first", f"least((range + 1) * {range_slots}, slots) - 1 AS last")
    )
    plan = lambda some: some.withColumn("plan", F.expr(_PLAN)).select(*ranges.columns, "start", "plan.*")
    rounds = Rounds(sizes.sparkSession, "mix-ranges")
    planned = rounds.write(plan(ranges.withColumn("start", F.expr(_GUESS))))
    while True:
        before = planned.select((F.col("range") + 1).alias("range"), F.col("given").alias("reached"))
        wrong = planned.join(before, "range").where("start != reached").select(*ranges.columns, F.col("reached").alias("start"))
        if wrong.isEmpty():
            break
        planned = rounds.write(planned.join(wrong, "range", "left_anti").unionByName(plan(wrong)))
    names = listed.select(F.posexplode("sources").alias("i", "source")).select("i", F.col("source.name").alias("_name"))
    blocks = planned.select("first", F.posexplode("blocks").alias("place", "block")).select("block.*", (F.col("first") + F.col("place")).alias("slot"))
    runs = blocks.groupBy("i", F.expr(f"k div {RUN_BLOCKS}").alias("_run")).agg(F.array_sort(F.collect_list("slot")).alias("_slots"))
    given = blocks.groupBy("i").agg(F.count("*").alias("_given"))
    return materialize(runs.join(given, "i").join(names, "i").drop("i"), "mix-plan")


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, *, flatten: float = 0.9, block_rows: int = 8, seed: int = 42,
) -> DataFrame:
    """``docs`` with ``mix_position``, from 0 without gaps, and ``mix_epoch``.

    Sorted by position, the rows hold every source in proportion to its weight,
    never a block of ``block_rows`` or more away from it. Without ``weights``, a
    source weighs its share of the blocks to the power of ``flatten``; a source
    missing from ``weights`` gets the smallest weight given. Weights must be
    above 0 and are taken in billionths of their sum. Every row is in the mix at
    least once, and the rows of a source that is too small for its weight come
    again in further epochs. Inside a source, rows follow a seeded hash of ``doc_id``. Rows
    without a source count as one source. Columns named like the two new ones
    are replaced. An empty table gives an empty mix.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be above 0, since every row is in the mix")
    total = docs.count()
    parts = total // ROWS_PER_PART + 1
    name = F.coalesce(F.col("source").cast("string"), F.lit(NO_SOURCE))
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = {"_name": name, "_part": F.pmod(order, F.lit(parts))}
    counts = docs.select("source", "doc_id").withColumns(dealt).groupBy("_name", "_part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_name", "_part", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_offset"))
    sizes = counts.groupBy(F.col("_name").alias("name")).agg(F.sum("rows").alias("rows"))
    if weights is None:
        weight = F.pow(F.ceil(F.col("rows") / block_rows), F.lit(flatten))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(given[F.col("name")], F.lit(min(weights.values()))).cast("double")
    plan = plan_mix(sizes.withColumn("weight", weight), block_rows)
    # Each part comes once in an epoch, with the slots of the blocks that its rows fall into.
    whole = sizes.select(F.col("name").alias("_name"), F.col("rows").alias("_all")).join(plan.where("_run = 0").select("_name", "_given"), "_name")
    known = (
        offsets.join(whole, "_name")
        .withColumn("mix_epoch", F.explode(F.expr(f"sequence(0L, (_given * {block_rows} - 1 - _offset) div _all)")))
        .withColumn("_offset", F.expr("_offset + mix_epoch * _all"))
        .withColumn("_first", F.expr(f"_offset div {block_rows}"))
        .withColumn("_last", F.expr(f"least((_offset + rows - 1) div {block_rows}, _given - 1)"))
        .withColumn("_run", F.explode(F.expr(f"sequence(_first div {RUN_BLOCKS}, _last div {RUN_BLOCKS})")))
        .withColumn("_first", F.expr(f"greatest(_first, _run * {RUN_BLOCKS})"))
        .join(plan.select("_name", "_run", "_slots"), ["_name", "_run"])
        .select("_name", "_part", "_offset", "mix_epoch", "_first", F.expr(
            f"slice(_slots, cast(_first % {RUN_BLOCKS} + 1 as int), cast(least(_last - _first + 1, {RUN_BLOCKS}) as int))"
        ).alias("_slots"))
    )

    rows = docs.select(F.struct("*").alias("_row"), "source", "doc_id").withColumns(dealt).drop("source", "doc_id")
    rank = F.row_number().over(Window.partitionBy("_name", "_part").orderBy(F.xxhash64(F.lit(seed + 1), "_row.doc_id"), "_row.doc_id"))
    ranked = rows.withColumn("_rank", rank)
    drawn = ranked.join(known, ["_name", "_part"]).withColumn("_at", F.expr("_offset + _rank - 1"))
    drawn = drawn.withColumn("_block", F.expr(f"_at div {block_rows} - _first")).where("_block >= 0 AND _block < size(_slots)")
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c not in ("mix_position", "mix_epoch")]
    return drawn.select(
        *kept, F.expr(f"_slots[cast(_block as int)] * {block_rows} + _at % {block_rows}").alias("mix_position"), "mix_epoch"
    )
