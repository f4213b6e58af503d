"""Fill-in-the-middle training text.

A share of the documents is cut at two seeded places into prefix, middle and
suffix, and rearranged so that a model reads both ends before it writes the
middle. The cuts fall between words: a unit is a word with the white space
before it. All cutting and joining is done by pyarrow's compute functions on
whole batches.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: A byte that never occurs in UTF-8, put after every word to cut there.
CUT = b"\xff"

_PIECES = "n long, prefix_chars long, middle_chars long, output string"


def split_units(texts: pa.Array) -> pa.Array:
    """The units of each text as lists of bytes; white space at the end is a unit of its own."""
    cut = pc.replace_substring_regex(texts.cast(pa.large_binary()), pattern=rb"([^\x20\x09-\x0D]+)", replacement=rb"\1" + CUT)
    units = pc.split_pattern(cut, pattern=CUT)
    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units)
    filled = pc.greater(pc.binary_length(flat), 0)
    return _lists(flat.filter(filled), parents.filter(filled), len(texts))


def _lists(values: pa.Array, parents: pa.Array, rows: int) -> pa.Array:
    """Lists of the values that share a parent, one for every row."""
    ends = np.cumsum(np.bincount(parents.to_numpy(zero_copy_only=False), minlength=rows))
    return pa.LargeListArray.from_arrays(pa.array(np.r_[0, ends], pa.int64()), values)


def rearrange(texts: pa.Array, forms: pa.Array, one: pa.Array, other: pa.Array, marks: Sequence[str] = MARKS) -> pa.Array:
    """Number of units, lengths of the pieces and the rearranged text of each row; nulls where the form is plain."""
    units = split_units(texts)
    n = pc.list_value_length(units).to_numpy(zero_copy_only=False)
    cuts = np.sort(np.stack([np.asarray(one) % (n + 1), np.asarray(other) % (n + 1)]), axis=0)
    values, parents = pc.list_flatten(units), pc.list_parent_indices(units)
    row = parents.to_numpy(zero_copy_only=False)
    ordinals = np.arange(len(values)) - (np.cumsum(n) - n)[row]
    roles = (ordinals >= cuts[0][row]).astype(np.int8) + (ordinals >= cuts[1][row])
    prefix, middle, suffix = (
        pc.binary_join(_lists(values.filter(own), parents.filter(own), len(texts)), pa.scalar(b"", pa.large_binary())).cast(pa.large_string())
        for own in (pa.array(roles == role) for role in range(3))
    )
    p, s, m = (pa.scalar(mark, pa.large_string()) for mark in marks)
    nothing = pa.scalar("", pa.large_string())
    plain = pc.equal(forms, "plain")
    output = pc.if_else(
        pc.equal(forms, "psm"),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing),
        pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing),
    )
    unless_plain = lambda a, kind: pc.if_else(plain, pa.scalar(None, a.type), a).cast(kind)
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), unless_plain(pc.utf8_length(prefix), pa.int64()),
         unless_plain(pc.utf8_length(middle), pa.int64()), unless_plain(output, pa.string())],
        ["n", "prefix_chars", "middle_chars", "output"],
    )


def _draw(digest: Column, i: int) -> Column:
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = 50, suffix_first_percent: int = 80,
    marks: Sequence[str] = MARKS, seed: int = 42,
) -> DataFrame:
    """``docs`` with the struct ``fim``: ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of
    those with the suffix first (form ``spm``), the others with the prefix first
    (``psm``). The draws depend on ``seed`` and the key alone, so equal keys are
    drawn alike, null keys too. A text that is null, empty or already holds a
    mark stays as it is (``plain``), with null lengths; a null text gives an
    empty output. Cuts may fall at the ends, which leaves a piece empty. A
    column named ``fim`` is replaced; other columns and repeated rows stay.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains(whole, F.lit(mark))
    form = (
        F.when((whole == "") | marked | (_draw(digest, 2) % 100 >= percent), "plain")
        .when(_draw(digest, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    )

    @F.arrow_udf(_PIECES)
    def pieces(texts: pa.Array, forms: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        return rearrange(texts, forms, one, other, marks)

    cut = docs.withColumn("fim", pieces(whole, form, _draw(digest, 0), _draw(digest, 1)))
    return cut.withColumn("fim", F.struct(
        "fim.n", form.alias("form"), "fim.prefix_chars", "fim.middle_chars", F.coalesce("fim.output", whole).alias("output")
    ))


def restore(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
