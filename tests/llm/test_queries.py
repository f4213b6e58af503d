"""The corpus jobs on a folder of small made-up tables, against plain versions of what they return."""

import hashlib
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from plexus.llm import queries

PASSAGE = " ".join(f"shared{i}" for i in range(40))
ITEM = "the seven grey otters crossed a frozen canal before the ferry left town"


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(seed, n=60):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 3000, n))


# Made-up texts, among them made-up credentials.
TEXTS = [None, "", " \n", "É", *[words(i) for i in range(20)], words(0), f"{words(30)} {PASSAGE} é", f"{PASSAGE} {words(31)}",
         f"{words(32)} {ITEM}", f"Password = 'hunter2hunter2' token:short {words(33)} AKIA{'X9' * 9} {'0123abcd' * 5}",
         f"é secret: abcdefgh_not AKIAAAAAAAAAAAAA {'f' * 31}"]


@pytest.fixture(scope="module")
def tables(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = [(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(len(TEXTS))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b1", ITEM), ("b2", "not in any text")], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, "y" * 1000]
    spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def test_scores_mark_the_documents_that_no_label_was_learnt_from(spark, tables):
    for query, folds, held in ((queries.toxicity, 5, 0), (queries.text_quality, 3, 1)):
        found = {r.doc_id: r for r in query(spark, tables).collect()}
        assert set(found) == set(range(len(TEXTS)))
        for i, r in found.items():
            assert r.held_out == (zlib.crc32(str(i).encode()) % folds == held)
            assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def test_secrets_have_their_places(spark, tables):
    kinds = {
        "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32),
    }
    for r in queries.secret_scan(spark, tables).collect():
        spans = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, TEXTS[r.doc_id] or "") if len(m[group]) >= least]
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert r.base_sha256 == sha(",".join(base)) and set(base) <= set(r.spans.split(",")) | {""}
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[2] == kind for s in spans) for kind in kinds)


def test_shards_grow_without_moving_rows_between_old_ones(spark, tables):
    found = queries.training_shards(spark, tables).collect()
    slots = defaultdict(list)
    for r in found:
        raw = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(raw) + 1, zlib.crc32(raw), "key")
        assert r.grown_shard in (r.shard, 8) and 0 <= r.shard < 8
        slots[r.shard].append(r.slot)
    assert len(found) == len(TEXTS) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_bytes_are_cut_out(spark, tables):
    raws = [(t or "").encode() for t in TEXTS]
    seen = Counter(raw[i : i + 200] for raw in raws for i in range(len(raw) - 199))
    for r in queries.repeated_passages(spark, tables).collect():
        raw = raws[r.doc_id]
        covered = {j for i in range(len(raw) - 199) if seen[raw[i : i + 200]] > 1 for j in range(i, i + 200)}
        kept = bytes(b for j, b in enumerate(raw) if j not in covered)
        runs = sum(j - 1 not in covered for j in covered)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(raw), len(covered), runs, sha(kept))


def test_benchmark_words_are_counted(spark, tables):
    found = {r.doc_id: (r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in queries.benchmark_contamination(spark, tables).collect()}
    clean = (0, 0, sha(""), False)
    assert found == {i: (13, 1, sha("b1"), True) if ITEM in (t or "") else clean for i, t in enumerate(TEXTS)}


def test_equal_large_pages_refer_to_the_last(spark, tables):
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in queries.page_archive(spark, tables).collect()}
    stored = {0: 0, 1: 0, 2: 9, 3: 9, 4: 999, 5: 999, 8: 1000}
    assert found == {i: (n, "response", None) for i, n in stored.items()} | {i: (1000, "revisit", 8) for i in (6, 7)}


def test_digests_show_that_rearranged_texts_can_be_restored(spark, tables):
    found = queries.fill_in_middle(spark, tables).collect()
    assert all(r.restored_sha256 == sha(TEXTS[r.doc_id] or "") for r in found)
    assert all((r.output_sha256 == r.restored_sha256) == (r.form == "plain") for r in found) and {r.form for r in found} >= {"plain", "spm"}


def test_every_document_is_in_the_mix_and_judged_by_the_rules(spark, tables):
    assert {r.doc_id for r in queries.source_mix(spark, tables).collect()} == set(range(len(TEXTS)))
    judged = {r.doc_id: r.kept for r in queries.junk_rules(spark, tables).collect()}
    assert judged[4] and not judged[0] and len(judged) == len(TEXTS)
    audit = queries.source_divergence(spark, tables).collect()
    assert {(r.source, r.part, r.item, r.value) for r in audit} == {(a, "pair", b, 0) for a in ("s0", "s1", "s2") for b in ("s0", "s1", "s2") if a != b}
