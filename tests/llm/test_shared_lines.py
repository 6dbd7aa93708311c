"""Line deduplication against a plain dictionary, on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from vaultkit.llm import line_dedup
from vaultkit.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, n_lines string"


def brute_force(rows):
    """What each document keeps, from a dictionary of all lines."""

    def key(line):
        line = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)

    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    pool = ["Line %d of the pool" % i for i in range(40)] + ["short", "exactly 10", "nine char", "ÉÉÉÉÉÉÉÉÉÉ", "ééééééééé", ""]
    dress = [str, str.upper, lambda x: f"  {x}\t", lambda x: x + "\r"]
    texts = ["\n".join(rng.choice(dress)(rng.choice(pool)) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    texts += [None, "", "\n", "\n\n", " \x0b ", "only here, once\nonly here, once", "w " * 50000 + "\nLine 1 of the pool"]
    return list(enumerate(texts))


def test_kept_lines_equal_brute_force(spark, rows):
    docs = spark.createDataFrame([(d, t, "other") for d, t in rows], SCHEMA).repartition(5)
    got = sorted((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_shared_lines(docs).collect())
    assert got == brute_force(rows)
    assert sum(r[2] for r in got) > 50


def test_digests_and_several_shards(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in line_dedup.documents_without_shared_lines(spark, str(tmp_path)).collect())
    assert got == [(d, n, gone, hashlib.sha256(t.encode()).hexdigest()) for d, n, gone, t in brute_force(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = line_dedup.index_shared_lines(docs, shard_lines=7)
    assert index.shards > 3
    documents, owner = index(line_dedup._hashes([b"line 1 of the pool", b"nowhere else"]))
    holders = [d for d, t in rows if "line 1 of the pool" in (t or "").lower()]
    assert list(documents) == [len(holders), 1] and list(owner) == [min(holders), -1]


def test_empty_table_and_rows_without_id(spark):
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a line of text", None), (None, "a line of text", None), (3, "a line of text", None)], SCHEMA)
    assert sorted((r.doc_id or 9, r.n_dropped) for r in line_dedup.drop_shared_lines(docs).collect()) == [(3, 0), (9, 1), (9, 1)]


def test_perfect_hash_gives_every_key_its_own_place():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50000).astype(np.uint64))
    index = PerfectHash.build(keys)
    assert (np.sort(index(keys)) == np.arange(len(keys))).all()
    assert len(index.words) * 64 < 5 * len(keys)
    assert len(PerfectHash.build(keys[:0])(keys[:3])) == 3
