"""The whole corpus pipeline over small tables made here, odd rows included."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, a string"


def sentence(rng, n, letters):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def write(spark, folder, documents, benchmark, labels):
    tables = {
        "documents": (documents, DOCUMENTS),
        "benchmark": (benchmark, "item_id string, text string"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_decisions_of_all_stages_take_effect(spark, tmp_path):
    """Made-up texts in two invented languages; junk is written in capitals with exclamation marks."""
    rng = random.Random(11)
    texts = {i: sentence(rng, 60, "abcdefg" if i % 2 else "rstuvwxyz") for i in range(200)}
    junk = {i: sentence(rng, 60, "abcdefg" if i % 2 else "rstuvwxyz").upper().replace(" ", "!! ") for i in range(200, 300)}
    item = sentence(rng, 20, "abcdefg")
    near = texts[1].split()
    special = {400: texts[1], 401: " ".join([*near[:-1], "changed"]), 402: f"{texts[3][:100]} {item}", 403: None, 404: "", 405: sentence(rng, 60, "hijklmn")}
    rows = [(i, t, None if i >= 400 else "xx" if i % 2 else "yy", None, None, 0.5, "extra") for i, t in (texts | junk | special).items()]
    labels = [(i, int(i < 200), 0) for i in range(300) if i % 3] + [(2, None, None), (999, 1, 0)]
    folder = write(spark, tmp_path, rows, [("q1", item), ("q2", None), ("q3", "")], labels)
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(texts)
    by_sequence = {}
    for r in pieces:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in by_sequence.values():
        ends = [0, *[offset + length for offset, length in sorted(held)]]
        assert [offset for offset, _ in sorted(held)] == ends[:-1] and ends[-1] <= 2048


def test_empty_tables_give_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [], [])).count() == 0
