"""Exact n-gram Jaccard join that skips work by relations between sets.

Documents are sets of word shingles. Equal sets are joined as one. Sets that
share too few shingles with all others together cannot link and drop out. The
rest are indexed by their rarest shingles:

* every index list has a leader, and all its sets are first compared with it.
  Where they form one component, the list is done;
* the rest of a list is cut into blocks by size and position, and a pair of
  blocks is skipped if the positions leave too few shingles to share;
* a set's answers follow from those of a similar set: two sets whose distances
  to their leader differ by more than a link allows are never compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.llm.components import connected_components
from vaultkit.llm.tables import stored, table
from vaultkit.llm.words import SPACED, hash_words, mix, shingle_sets, text_slices

SHINGLE_WORDS = 5
#: Documents link if their sets share this many hundredths of their union.
PERCENT = 75
#: Shingles that one part of the sharing count holds on average.
PART_BYTES = 32_000_000
COUNT_BYTES = 6_000_000
#: A part is settled in so many ranges of its shingles, one after the other, to bound memory.
RANGES = 8
BLOCK_SETS = 64


def _set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell different sets apart."""
    return tuple(int(mix(shingles + np.uint64(seed)).sum(dtype=np.uint64).astype(np.int64)) for seed in (11, 29))


def shingle_profiles(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and the key (a, b) of every document's shingle set."""

    def run(batches):
        for batch in batches:
            rows = [
                (len(s), *_set_key(s))
                for _, _, texts in text_slices(batch.column(1))
                for s in shingle_sets(hash_words(texts, SPACED), SHINGLE_WORDS)
            ]
            if rows:
                columns = [pa.array(x, type=pa.int64()) for x in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_shingles", "a", "b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, a long, b long")


def _shared_shingles(docs: DataFrame) -> DataFrame:
    """For every set key ``a``: at least as many shingles as other sets share with it.

    Shingles that several sets of a batch hold are settled there and sent on
    once, so a passage found everywhere costs one entry per batch.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES

    def send(batches):
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0), COUNT_BYTES):
                rows = []
                sets = {_set_key(s)[0]: s for s in shingle_sets(hash_words(texts, SPACED), SHINGLE_WORDS) if len(s)}
                if not sets:
                    continue
                keys = np.array(list(sets), dtype=np.int64)
                owner = np.repeat(np.arange(len(keys)), [len(s) for s in sets.values()])
                shingles = np.concatenate(list(sets.values()))
                order = np.argsort(shingles, kind="stable")
                shingles, owner = shingles[order], owner[order]
                same = shingles[1:] == shingles[:-1]
                shared = np.r_[False, same] | np.r_[same, False]
                local = np.bincount(owner[shared], minlength=len(keys))
                rows.append((-1, keys[local > 0].tobytes(), local[local > 0].astype(np.int64).tobytes(), b""))
                first = np.r_[True, ~same]
                of = np.where(shared, len(keys), owner)[first]  # the extra owner stands for "several"
                shingles = shingles[first]
                part = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                cuts = np.searchsorted(part, np.arange(parts + 1))
                for at in np.flatnonzero(np.diff(cuts)):
                    own = of[cuts[at] : cuts[at + 1]]
                    by_owner = np.argsort(own, kind="stable")
                    low = (shingles[cuts[at] : cuts[at + 1]][by_owner] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                    counts = np.bincount(own, minlength=len(keys) + 1)
                    held = np.flatnonzero(counts)
                    rows.append((int(at), np.append(keys, 0)[held].tobytes(), counts[held].astype(np.int64).tobytes(), low.tobytes()))
                columns = zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in columns], names=["part", "sets", "sizes", "low"])

    def settle(parcels):
        keys = np.concatenate([np.frombuffer(x, np.int64) for x in parcels["sets"]])
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in parcels["sizes"]])
        if parcels["part"].iloc[0] >= 0:
            # 32 bits are enough within a part: a chance match only keeps a set that is compared in full later.
            low = np.concatenate([np.frombuffer(x, np.uint32) for x in parcels["low"]])
            names, owner = np.unique(keys, return_inverse=True)
            owner = np.repeat(owner.astype(np.uint32), counts)
            counts = np.zeros(len(names), dtype=np.int64)
            range_of = (low.astype(np.uint64) * np.uint64(RANGES) >> np.uint64(32)).astype(np.uint8)
            for at in range(RANGES):
                here = range_of == at
                entries = np.unique(low[here].astype(np.uint64) << np.uint64(32) | owner[here])
                same = (entries[1:] ^ entries[:-1]) <= np.uint64(0xFFFFFFFF)
                shared = (np.r_[False, same] | np.r_[same, False])[: len(entries)]
                counts += np.bincount((entries[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64), minlength=len(names))
            keys = names
        keys, counts = keys[counts > 0], counts[counts > 0]
        bucket = keys.view(np.uint64) % np.uint64(parts)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(parts + 1))
        rows = [
            (int(at), keys[order[cuts[at] : cuts[at + 1]]].tobytes(), counts[order[cuts[at] : cuts[at + 1]]].tobytes())
            for at in np.flatnonzero(np.diff(cuts))
        ]
        return type(parcels)(rows, columns=["bucket", "sets", "sizes"])

    def add_up(found):
        keys, owner = np.unique(np.concatenate([np.frombuffer(x, np.int64) for x in found["sets"]]), return_inverse=True)
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in found["sizes"]])
        return type(found)({"a": keys, "shared": np.bincount(owner, counts).astype(np.int64)})

    # Settled counts need no partner, so they are dealt by batch rather than gathered in one group.
    sent = docs.select("text").mapInArrow(send, "part int, sets binary, sizes binary, low binary")
    group = F.when(F.col("part") < 0, F.xxhash64("sets") % parts).otherwise(F.col("part").cast("long"))
    settled = sent.groupBy((F.col("part") < 0).alias("settled"), group.alias("group")).applyInPandas(
        settle, "bucket int, sets binary, sizes binary"
    )
    return settled.groupBy("bucket").applyInPandas(add_up, "a long, shared long")


def _sets_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The shingle sets of the chosen documents (id, n, a)."""

    def run(batches):
        for batch in batches:
            wanted = batch.column(2).to_pylist()
            for start, _, texts in text_slices(batch.column(1)):
                ids, found = [], []
                for row, s in enumerate(shingle_sets(hash_words(texts, SPACED), SHINGLE_WORDS), start):
                    if _set_key(s)[0] == wanted[row]:  # a repeated id may bring another text
                        ids.append(row)
                        found.append(s.astype(np.int64))
                if not ids:
                    continue
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids)), sets], names=["id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(chosen.select("id", "a"), "id")
    return texts.mapInArrow(run, f"id {kind}, shingles array<long>").dropDuplicates(["id"])


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact overlap of pairs (x, y, ...): adds distance (1 - Jaccard) and linked."""
    left = sets.select(F.col("id").alias("x"), F.col("shingles").alias("of_x"))
    right = sets.select(F.col("id").alias("y"), F.col("shingles").alias("of_y"))
    both = pairs.join(left, "x").join(right, "y").withColumn("same", F.size(F.array_intersect("of_x", "of_y")))
    union = F.size("of_x") + F.size("of_y") - F.col("same")
    return both.select(
        *pairs.columns, (1 - F.col("same") / union).alias("distance"), (F.col("same") * 100 >= union * PERCENT).alias("linked")
    )


def _could_link(n: Column, m: Column, at: Column, other_at: Column) -> Column:
    """Whether sets of sizes n and m that meet at these positions of their order can still share enough."""
    needed = F.ceil((n + m) * PERCENT / (100 + PERCENT) - 1e-9)
    return (F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT) & (F.least(n - at, m - other_at) >= needed)


def _rarest(sets: DataFrame) -> DataFrame:
    """Index entries: every set's rarest shingles, as many as any link must touch.

    Shingles held by one set come first in the order and need no entry. Sets
    whose own shingles already fill these places link with nothing.
    """
    entries = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    lists = entries.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("id").alias("leader")).where("sets > 1")
    common = entries.join(lists, "shingle").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle", "leader"))).alias("common")
    )
    alone = F.col("n") - F.size("common")
    places = F.col("n") - F.ceil(F.col("n") * PERCENT / 100 - 1e-9) + 1 - alone
    return common.where(places > 0).select("id", "n", alone.alias("alone"), F.posexplode(F.slice("common", 1, places.cast("int")))).select(
        "id", "n", (F.col("alone") + F.col("pos")).alias("at"), "col.*"
    )


def _blocked_pairs(entries: DataFrame) -> DataFrame:
    """Pairs (x, y) of sets from different components (a, b) that an index list does not rule out."""
    band = F.floor(F.log("n") / -np.log(PERCENT / 100)).cast("int")
    spread = F.pmod(F.xxhash64("id"), F.ceil(F.col("sets") / BLOCK_SETS))
    # A component's sets share blocks of their own, which are never paired with each other.
    kind = F.when(F.col("component") != F.col("id"), F.col("component"))
    depth = F.floor(F.log2(F.col("at") + 1))
    blocks = entries.groupBy("shingle", band.alias("band"), depth.alias("depth"), kind.alias("kind"), spread.alias("spread")).agg(
        F.collect_list(F.struct("id", "n", "at", "component", "distance")).alias("held"),
        F.min("n").alias("least"),
        F.max(F.col("n") - F.col("at")).alias("rest"),
    )
    x, y = blocks.alias("x"), blocks.alias("y")
    needed = (F.col("x.least") + F.col("y.least")) * PERCENT / (100 + PERCENT)
    useful = (
        (F.abs(F.col("x.band") - F.col("y.band")) <= 1)
        & (F.least("x.rest", "y.rest") >= needed - 1e-9)
        & (F.col("x.kind").isNull() | F.col("y.kind").isNull() | (F.col("x.kind") != F.col("y.kind")))
    )

    def worth_comparing(p: Column, q: Column) -> Column:
        near = F.coalesce(F.abs(p["distance"] - q["distance"]) <= 1 - PERCENT / 100 + 1e-9, F.lit(True))
        return (p["id"] < q["id"]) & (p["component"] != q["component"]) & near & _could_link(p["n"], q["n"], p["at"], q["at"])

    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & useful).select(F.explode("x.held").alias("p"), F.col("y.held").alias("q"))
    pairs = pairs.select("p", F.explode(F.filter("q", lambda q: worth_comparing(F.col("p"), q))).alias("q"))
    return pairs.select(
        F.col("p.id").alias("x"), F.col("q.id").alias("y"), F.col("p.component").alias("a"), F.col("q.component").alias("b")
    ).distinct()


def _mixed_lists(entries: DataFrame, parts: DataFrame) -> DataFrame:
    """Entries with their component, of those lists whose sets are not all in one."""
    placed = entries.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("m"), F.max("component").alias("n")).where("m <> n")
    return stored(placed.join(mixed.select("shingle"), "shingle", "left_semi"), "index-entries")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by links of Jaccard similarity 0.75 or more.

    One row per input row: doc_id, n_shingles and component_id, the smallest id
    reachable by links. Null and empty texts have no shingles and link with
    nothing. Rows without an id belong to the group of their exact copies, if
    any. Other columns are ignored; an empty table gives an empty result.
    """
    profiles = stored(shingle_profiles(docs), "shingle-profiles")
    classes = profiles.where("n_shingles > 0").groupBy("a", "b").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.count("*").alias("copies")
    )
    shared = _shared_shingles(docs).withColumnRenamed("a", "key")
    chosen = classes.join(shared, F.col("a") == F.col("key")).where(F.col("shared") * 100 >= F.col("n") * PERCENT)
    sets = stored(_sets_of(docs, chosen.where("id is not null")), "shingle-sets")
    entries = stored(_rarest(sets), "rarest-shingles")

    first = entries.where("id <> leader").select(F.col("id").alias("x"), F.col("leader").alias("y")).distinct()
    led = stored(_links(first, sets), "links-to-leaders")
    parts = connected_components(led.where("linked").select(F.col("x").alias("a"), F.col("y").alias("b")))
    known = led.select(F.col("x").alias("id"), F.col("y").alias("leader"), "distance")
    rest = _mixed_lists(entries.join(known, ["id", "leader"], "left").where("id <> leader"), parts)
    # What remains can only connect whole components, so these are the nodes of the second graph.
    bridges = connected_components(_links(_blocked_pairs(rest), sets).where("linked").select("a", "b"))
    bridges = bridges.select(F.col("node").alias("part"), F.col("component").alias("whole"))

    named = classes.join(parts, F.col("id") == F.col("node"), "left").withColumn("part_id", F.coalesce("component", "id"))
    named = named.join(bridges, F.col("part_id") == F.col("part"), "left")
    named = named.where("copies > 1 or component is not null or whole is not null").select(
        "a", "b", F.coalesce("whole", "part_id").alias("group_id")
    )
    return profiles.join(named, ["a", "b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id")
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near duplicates among all documents of a folder."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest id; columns stay.

    Rows without an id stay, as do texts without words. Rows that repeat an id
    count as one document and stay or go together.
    """
    others = near_duplicate_groups(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(others, docs["doc_id"] == others["_other"], "left_anti")
