"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made here."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultkit.llm import decontaminate, language, licenses, ngram_model, packing, quality, set_join, sharding, toxicity, vector_search
from vaultkit.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def alnum(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, nulls, empty and very long ones."""
    rng = random.Random(3)
    rows = [sentence(rng, rng.randint(1, 80)) for _ in range(60)]
    base = sentence(rng, 100).split()
    for i in range(12):
        rows.append(" ".join(base[:i] + ["New%d" % i] + base[i + 1 :]))
    rows += [rows[0], rows[0].upper(), None, "", " \n", "É é ÉCOLE", "one", "one", sentence(rng, 20000), "x" * 5000]
    drifting = sentence(rng, 120).split()
    for _ in range(40):  # each links with the next ones, the first not with the last
        drifting[rng.randrange(120)] = sentence(rng, 1)
        rows.append(" ".join(drifting))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents, with other columns null and one more whose name an operator also uses."""
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("other")).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_contamination_equals_brute_force(spark, docs, texts, empty):
    items = [(1, " ".join(texts[65].split()[5:40])), (2, "One"), (3, None), (4, "nowhere " * 15), (5, texts[65])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(docs, bench).collect()}
    for i, text in enumerate(texts):
        words, hit, found = alnum(text), set(), set()
        for item, passage in items:
            own = alnum(passage)
            n = min(len(own), 13)
            windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else set()
            for k in range(len(words) - n + 1) if n else ():
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(str(item))
        assert got[i] == (len(words), len(hit), sorted(found)), i
    assert decontaminate.contamination(empty, bench).count() == 0
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == len(texts)
    assert decontaminate.drop_contaminated(docs, bench).columns == docs.columns


def test_near_duplicate_groups_equal_brute_force(docs, texts, empty):
    sets = []
    for text in texts:
        w = spaced(text)
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    got = sorted(set_join.near_duplicate_groups(docs).collect())
    assert [tuple(r) for r in got] == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]
    kept = set_join.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, g in enumerate(group) if i == g]
    assert kept.columns == docs.columns
    assert set_join.near_duplicate_groups(empty).count() == 0


def test_components_of_paths_stars_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(100, 140)] + [(200, n) for n in range(201, 230)] + [(7, 7)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    expected = {n: n for edge in edges if edge[0] != edge[1] for n in edge}
    for _ in expected:
        for a, b in edges:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    found = connected_components(spark.createDataFrame(edges + edges[:20], "a long, b long")).collect()
    assert len(found) == len(expected) and dict(found) == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_packing_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.packed(docs).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == packing.LENGTH).all()
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= packing.LENGTH
    assert rows.sequence_id.nunique() <= rows.length.sum() // packing.LENGTH + 2
    assert packing.packed(empty).count() == 0


def test_best_fit_respects_every_capacity():
    lengths = np.array([5, 5, 5, 5, 3, 3])
    bins, _ = packing.best_fit(lengths, capacity=20, max_documents=3, max_attention=60)
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 20 and len(own) <= 3 and (own**2).sum() <= 60


def test_shards_hold_equal_bytes_without_gaps(spark, empty):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.lit("z"), (F.col("id") % 50).cast("int"))).otherwise("same").alias("text"))
    sized = rows.select("doc_id", sharding.text_key().alias("key"), (F.length("text") + 1).cast("long").alias("size"))
    got = sharding.shard_by_size(sized, 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 4000 and len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * 51
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    none = empty.select("doc_id", sharding.text_key().alias("key"), F.lit(1).cast("long").alias("size"))
    assert sharding.shard_by_size(none).count() == 0


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=6).tolist()) for i in range(300)] + [(300, [1.0] * 6), (301, [1.0] * 6), (302, None), (303, [float("nan")] * 6), (304, [])]
    whole = vector_search.whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    got = [tuple(r) for r in vector_search.top_products(whole, whole.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()]
    rows = {i: np.floor(64 * np.float32(v).astype(float)) if v else np.zeros(6) for i, v in vectors if i not in (302, 303)}
    want = []
    for q in sorted(i for i in rows if i % 20 == 0):
        best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:5]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert got == want
    assert vector_search.top_products(whole.limit(0), whole.limit(0)).count() == 0


def test_ngram_model_counts_and_beats_single_words(spark, docs, texts, empty):
    model = ngram_model.train_kneser_ney(docs)
    from vaultkit.llm.scoring import score_texts

    got = {r.doc_id: r for r in score_texts(docs, model, "n_tokens long, n_known long, base_score double, score double").collect()}
    assert model.tokens == sum(len(spaced(t)) + 1 for t in texts)
    assert all(got[i].n_tokens == got[i].n_known == len(spaced(t)) + 1 for i, t in enumerate(texts))
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())
    assert ngram_model.train_kneser_ney(empty).tokens == 0


def test_language_of_held_out_texts(spark, docs, empty):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 40, "abcde" if i % 2 else "vwxyz"), "xx" if i % 2 else "yy", None, None) for i in range(200)]
    frame = spark.createDataFrame(rows + [(900, None, "xx", None, None), (901, "12 !", "yy", None, None)], SCHEMA)
    model = language.train_language_model(frame.where("doc_id < 150"))
    from vaultkit.llm.scoring import score_texts

    got = {r.doc_id: r.lang for r in score_texts(frame, model, "lang string, score double").collect()}
    assert all(got[i] == lang for i, _, lang, _, _ in rows) and got[900] == got[901] == "und"
    assert language.keep_known_languages(frame).count() == 200
    assert language.keep_known_languages(empty).count() == 0
    # Short texts are judged as well, by what texts of their length reach.
    short = [(i, sentence(rng, 3, "abcde" if i % 2 else "vwxyz")) for i in range(40)] + [(i, sentence(rng, 4, "jklmn")) for i in range(100, 140)]
    kept = [r.doc_id for r in score_texts(spark.createDataFrame(short, "doc_id long, text string"), model, "accepted boolean").where("accepted").collect()]
    assert sum(i < 100 for i in kept) == 40 and sum(i >= 100 for i in kept) <= 4


def test_quality_grades_are_ordered_and_select(spark, empty):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 40).upper() + "!!" if i % 3 == 0 else sentence(rng, 40), None, None, None) for i in range(300)]
    frame = spark.createDataFrame([*rows, (999, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(200)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good(frame, labels).collect()}
    assert {i for i in range(200, 300) if i % 3} <= kept and not {i for i in range(200, 300) if i % 3 == 0} & kept
    model = quality.train_grade_model(frame, quality.graded_ratings(labels))
    assert (np.diff(model.thresholds) > 0).all()
    assert quality.keep_good(empty, labels.limit(0)).count() == 0


def test_toxicity_finds_gapped_insults(spark, empty):
    """The insult and its misspellings are made up for this test."""
    rng = random.Random(7)
    insult = ["grumpfol", "grumpfoly", "grumpfolen"]
    rows = []
    for i in range(400):
        words = sentence(rng, 30).split()
        if i % 2:
            words[rng.randrange(30)] = rng.choice(insult)
        rows.append((i, " ".join(words), None, None, None))
    odd = [(900, "abc grumxpfol def"), (901, "abc gru-mpfol def"), (902, "g r u m p f o l"), (903, "abc def"), (904, None), (905, "")]
    frame = spark.createDataFrame(rows + [(i, t, None, None, None) for i, t in odd], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(frame, labels)
    from vaultkit.llm.scoring import score_texts

    got = {r.doc_id: r.score for r in score_texts(frame, model, "score double").collect()}
    assert all((got[i] >= toxicity.TOXIC_FROM) == bool(i % 2) for i in range(300, 400))
    assert min(got[900], got[901], got[902]) >= toxicity.TOXIC_FROM > max(got[903], got[904], got[905])
    assert toxicity.train_toxicity_model(empty, labels.limit(0)).slope == 0


def test_license_notices(spark):
    rows = [
        (1, "Under the MIT License, or: GNU general-public license; mit license"),
        (2, "SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0-only WITH Classpath-exception-2.0) AND MIT"),
        (3, None),
        (4, "commit licensed accurately"),
    ]
    got = {r.doc_id: r for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 2, 9, "gpl,mit")
    assert got[2].labels == "apache,gpl,mit" and got[2].permissive and got[2].base_labels == ""
    assert got[3].n_words == 0 and got[3].first_word is None and got[4].n_base == 0


@pytest.mark.parametrize(
    "expression, value",
    [("mit or gpl-3.0", True), ("mit and gpl-3.0", False), ("gpl-2.0 or mit and isc", True), ("(gpl-2.0 or mit) and gpl-3.0", False), ("and", None), ("mit or", True), ("(mit", True)],
)
def test_license_expressions(expression, value):
    assert licenses.evaluate(expression)[1] is value
