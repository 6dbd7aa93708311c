"""Benchmark decontamination by winnowing.

A text's fingerprints are the smallest k-gram hash of every run of ``w``
consecutive k-grams. Two texts that share ``w + k - 1`` words share the run and
therefore its fingerprint, so a join on fingerprints finds every shared span of
that length. Each hit is then extended: the words around the document's
fingerprint are compared with the whole benchmark window, which makes the
result exact. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.llm.tables import stored, table

WINDOW = 13
GRAM = 5
#: Share of a document's words that must be covered before it counts as contaminated.
MIN_COVERED = 0.05

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A fingerprint is one long: hash in the upper bits, word position in the lower 30.
_POSITION_BITS = 30


def words(text: Column) -> Column:
    """Words of a text: letters, digits and non-ASCII characters, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _GAP), "")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, _GAP), "")), F.lit(0)).cast("long")


def _grams(tokens: Column, gram: int) -> Column:
    """Hash and start of every k-gram, packed so that the smaller hash sorts first."""
    starts = F.sequence(F.lit(0), F.size(tokens) - gram)
    packed = F.transform(
        starts, lambda i: F.shiftleft(F.xxhash64(F.slice(tokens, i + 1, gram)), _POSITION_BITS).bitwiseOR(i.cast("long"))
    )
    return F.when(F.size(tokens) >= gram, packed).otherwise(F.array().cast("array<bigint>"))


def _hash_part(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")


def _windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """One row per window of every item: item_id, span, words, fingerprint and its offset in the window."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    items = items.withColumn("span", F.least(F.size("w"), F.lit(window)))
    runs = items.select("item_id", "span", F.explode(F.expr("transform(sequence(1, size(w) - span + 1), i -> slice(w, i, span))")).alias("words"))
    lead = F.array_min(_grams(F.col("words"), gram))
    whole = F.shiftleft(F.xxhash64("words"), _POSITION_BITS)  # shorter than a k-gram: the item is its own fingerprint
    return runs.distinct().withColumn("lead", F.coalesce(lead, whole)).select(
        "item_id", "span", "words", _hash_part(F.col("lead")).alias("print"), _position(F.col("lead")).alias("offset")
    )


def _fingerprints(docs: DataFrame, span: int, gram: int) -> DataFrame:
    """Winnowed fingerprints of documents for windows of ``span`` words, each with the words around it."""
    gram = min(gram, span)
    run = span - gram + 1
    reach = span - gram
    # No filter on these columns: pushed down, it would split the text anew for every word.
    docs = docs.withColumn("grams", _grams(F.col("w"), gram))
    least = F.expr(
        f"if(size(grams) < {run}, array(), "
        f"array_distinct(transform(sequence(1, size(grams) - {run - 1}), i -> array_min(slice(grams, i, {run})))))"
    )
    around = F.transform(
        least,
        lambda p: F.struct(
            _hash_part(p).alias("print"),
            _position(p).alias("at"),
            F.slice(F.col("w"), F.greatest(_position(p) - reach, F.lit(0)) + 1, gram + 2 * reach).alias("near"),
        ),
    )
    return docs.select("doc_id", "text_hash", F.inline(around)).withColumn("span", F.lit(span))


def covered_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Every place where a benchmark window occurs in a document.

    Returns doc_id, text_hash (of the document's text), item_id, start (word
    position) and span (window length). An item shorter than ``window`` words is
    one window of its own length; texts without words have none.
    """
    items = stored(_windows(benchmark, window, gram), "benchmark-windows")
    # At most `window` different spans exist, nearly always just one.
    spans = sorted(r.span for r in items.select("span").distinct().collect()) or [window]
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    prints = None
    for span in spans:
        part = _fingerprints(split, span, gram)
        prints = part if prints is None else prints.unionByName(part)
    hits = prints.join(items, ["print", "span"])
    # Extend the hit to the whole window: where it would start, and where that is among the words kept.
    start = F.col("at") - F.col("offset")
    kept_from = F.greatest(F.col("at") - (F.col("span") - F.least(F.lit(gram), F.col("span"))), F.lit(0))
    inside = start - kept_from + 1
    same = F.slice("near", F.greatest(inside, F.lit(1)), F.col("span")) == F.col("words")
    return hits.where((start >= 0) & (inside >= 1) & same).select(
        "doc_id", "text_hash", "item_id", start.alias("start"), "span"
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM, min_covered: float = MIN_COVERED
) -> DataFrame:
    """How much of each document consists of benchmark passages.

    One row per input row: doc_id, text_hash, n_words, n_hit (words inside any
    window), items (distinct item ids, as sorted strings) and contaminated. Null
    and empty texts have no words and are clean; an empty benchmark leaves every
    document clean. Repeated rows get equal results; other columns are ignored.
    """
    found = covered_windows(docs, benchmark, window, gram).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("start", "span"))).alias("places"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    # Union of the windows' intervals, read from left to right.
    covered = F.expr(
        "aggregate(places, named_struct('n', 0L, 'end', 0), (a, p) -> named_struct("
        "'n', a.n + greatest(p.start + p.span - greatest(p.start, a.end), 0), 'end', greatest(a.end, p.start + p.span)), a -> a.n)"
    )
    found = found.select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), covered.alias("_hit"), F.col("items").alias("_items")
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("n_words"))
    hit = F.coalesce("_hit", F.lit(0)).cast("long")
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        hit.alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"),
        ((hit > 0) & (hit >= F.col("n_words") * F.lit(min_covered))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document of a folder against its benchmark table."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without those that benchmark passages cover by ``MIN_COVERED`` or more; columns stay."""
    bad = contamination(docs, benchmark).where("contaminated").select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")
    )
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_doc"]) & (F.xxhash64(docs["text"]) == bad["_hash"]), "left_anti")
