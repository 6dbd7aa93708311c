"""Licence tags with prose, missing ratings and packing of tiny documents, on made-up rows."""

import re
import time

import numpy as np
import pyarrow as pa

from vaultkit.llm import licenses, packing, quality, vector_search
from vaultkit.llm.words import text_slices


def scanned(texts):
    return licenses.scan(next(text_slices(pa.array(texts), 1 << 40))[2])


def test_prose_after_a_licence_tag_is_no_licence():
    tag = "SPDX-License-Identifier: "
    got = scanned([tag + "see LICENSE file", tag + "MIT", tag + "(GPL-2.0-only OR CC0-1.0)", tag + "Foo AND MIT", tag])
    assert got["labels"] == ["", "mit", "cc0,gpl", "mit", ""]
    assert got["permissive"] == [None, True, True, False, None]
    assert got["score"][0] == 0


def test_phrase_places_equal_brute_force_and_many_hits_are_quick():
    texts = ["cc by CC-BY mit license. apache  license mit license", "no licence", "cc by by cc by", "gnu general public license apache license"]
    got = scanned(texts)
    for i, text in enumerate(texts):
        words = re.findall("[a-z0-9]+", text.lower())
        places = [j for j in range(len(words)) for p in licenses.PHRASES if words[j : j + len(p.split())] == p.split()]
        assert (got["n_base"][i], got["first_word"][i], got["last_word"][i]) == (len(places), min(places, default=None), max(places, default=None))
    start = time.process_time()
    assert scanned(["mit license " * 200_000])["n_base"] == [200_000]
    assert time.process_time() - start < 10


def test_missing_ratings_give_no_grade(spark):
    rows = [(1, 0, None), (2, 1, 0), (3, 1, 1), (4, None, 0), (5, 1, None), (None, 1, 0)]
    got = quality.graded_ratings(spark.createDataFrame(rows, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, got.collect())) == [(1, 0), (2, 2), (3, 1)]


def test_tiny_documents_fill_sequences():
    sequence, offset = packing.best_fit(np.ones(4096, dtype=np.int64))
    assert len(set(sequence)) == 2 and sorted(offset) == sorted([*range(2048)] * 2)


def test_group_bounds_hold_and_best_rows_equal_brute_force():
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 60, (6, 8))
    rows = np.round(centres[rng.integers(0, 6, 3000)] + rng.normal(0, 4, (3000, 8)))
    rows[500:900] = rows[500]
    ids, queries = rng.permutation(3000), np.arange(0, 3000, 40)
    who, found, scores = vector_search.best_of_block(rows[queries], ids[queries], rows, ids, rows[:16], 20)
    for q in queries:
        products = rows @ rows[q]
        want = sorted((-s, i) for s, i in zip(products, ids) if i != ids[q])[:20]
        assert [(-s, i) for s, i in zip(scores[who == ids[q]], found[who == ids[q]])] == want
