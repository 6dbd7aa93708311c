"""Generic hub, link and satellite loaders.

Each loader is a pure DataFrame-to-DataFrame function over a *keyed feed*: a
frame that already carries hash keys, hash diffs and two batch columns,
``_load_date`` (when the batch is loaded) and ``_record_source``.  A
single-batch load gives every row the same literal load date; a history load
uses each row's extract time, so one pass of grouping and windows rebuilds
what loading the extracts one by one would store.

Scale notes: every loader aggregates with partial (map-side) aggregation
before its shuffle, so a key that holds a large share of the rows is reduced
to one row per batch and hash diff before any exchange.  Windows only ever
see one row per key and batch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.functions.keys import composite_hash_key
from vaultkit.model import HASH_DIFF, LOAD_DATE, LOAD_END_DATE, RECORD_SOURCE, Hub, Link, Satellite

BATCH = "_load_date"
SOURCE = "_record_source"
ROWS = "_rows"
# True for rows that take the place of all stored rows of their key.
REPLACES = "_replaces"


def with_batch(df: DataFrame, load_date: Column | str, record_source: Column | str) -> DataFrame:
    """Stamp the batch load time and record source on every row."""
    ld = F.col(load_date) if isinstance(load_date, str) else load_date
    rs = F.col(record_source) if isinstance(record_source, str) else record_source
    return df.withColumns({BATCH: ld.cast("timestamp_ntz"), SOURCE: rs})


def _earliest() -> Column:
    """Earliest batch of a group with the smallest record source at that time."""
    return F.min(F.struct(F.col(BATCH).alias("ld"), F.col(SOURCE).alias("rs"))).alias("_first")


def first_rows(keyed: DataFrame, *key: str) -> DataFrame:
    """One row per key with its earliest batch and that batch's source."""
    return keyed.groupBy(*key).agg(_earliest()).select(*key, F.col("_first.ld").alias(BATCH), F.col("_first.rs").alias(SOURCE))


def hub_rows(keyed: DataFrame, hub: Hub) -> DataFrame:
    """One row per hash key: smallest business key spelling, first load and its source."""
    return (
        keyed.groupBy(hub.key)
        .agg(F.min(hub.source).alias(hub.business_key), _earliest())
        .select(hub.key, hub.business_key, F.col("_first.ld").alias(LOAD_DATE),
                F.col("_first.rs").alias(RECORD_SOURCE))
    )


def link_rows(keyed: DataFrame, link: Link) -> DataFrame:
    """One row per distinct combination of parent keys (and extra columns).

    Rows are grouped on the parent keys first and the link key is hashed once
    per group; a per-row link (one row per feed line) is a plain projection.
    """
    group = [*link.parents, *link.extra]
    out = link.stored_columns
    if link.per_row:
        return keyed.select(link.key, *out, F.col(BATCH).alias(LOAD_DATE), F.col(SOURCE).alias(RECORD_SOURCE))
    key = composite_hash_key(*link.parents, *[F.col(e).cast("string") for e in link.extra])
    return keyed.groupBy(*group).agg(_earliest()).select(
        key.alias(link.key), *out, F.col("_first.ld").alias(LOAD_DATE), F.col("_first.rs").alias(RECORD_SOURCE),
    )


def line_link_rows(keyed: DataFrame, link: Link, line: str = "row_id") -> DataFrame:
    """Line link with history: one row per line, taken from its earliest batch."""
    first = F.min(F.struct(F.col(BATCH).alias("ld"), F.col(SOURCE).alias("rs"),
                           *[F.col(p) for p in link.parents], F.col(link.key))).alias("_first")
    return keyed.groupBy(line).agg(first).select(
        F.col(f"_first.{link.key}").alias(link.key),
        *[F.col(f"_first.{p}").alias(p) for p in link.parents],
        F.col(line),
        F.col("_first.ld").alias(LOAD_DATE),
        F.col("_first.rs").alias(RECORD_SOURCE),
    )


def _ordering(sources: list[str]) -> list[Column]:
    """Sort key that orders a tuple of values ascending with NULLs last."""
    out: list[Column] = []
    for i, s in enumerate(sources):
        out.append(F.col(s).isNull().alias(f"_n{i}"))
        out.append(F.col(s).alias(f"_v{i}"))
    return out


def hash_counts(keyed: DataFrame, sat: Satellite, rows: Column | None = None) -> DataFrame:
    """Rows per key, batch and hash diff, with the smallest value tuple and source.

    ``rows`` sums them up where a row of ``keyed`` stands for several.
    """
    return keyed.groupBy(sat.key, BATCH, F.col(sat.hash_diff).alias(HASH_DIFF)).agg(
        (F.count(F.lit(1)) if rows is None else rows).alias(ROWS),
        F.min(F.struct(*_ordering(sat.order_sources))).alias("_vals"),
        F.min(SOURCE).alias("_rs"),
    )


def winners_from_counts(counts: DataFrame, sat: Satellite) -> DataFrame:
    """Pick each key's winning hash diff per batch from ``hash_counts``."""
    # Placing the reduced rows by key alone lets the winner aggregation and the
    # version windows that follow share one exchange; after the reduction a
    # key holds at most a few rows per batch, so the placement cannot skew.
    return _winners(counts.repartition(sat.key), sat)


def _winners(counts: DataFrame, sat: Satellite) -> DataFrame:
    srcs = sat.order_sources
    winner = counts.groupBy(sat.key, BATCH).agg(
        F.min(F.struct((-F.col(ROWS)).alias("_neg"), F.col(HASH_DIFF), F.col("_vals"), F.col("_rs"))).alias("_w")
    )
    attrs = [F.col(f"_w._vals._v{srcs.index(src)}").alias(src) for src in srcs]
    return winner.select(sat.key, BATCH, F.col(f"_w.{HASH_DIFF}").alias(HASH_DIFF),
                         F.col("_w._rs").alias(RECORD_SOURCE), *attrs)


def batch_winners(keyed: DataFrame, sat: Satellite) -> DataFrame:
    """Reduce a satellite's feed rows to one winning row per key and batch.

    Per key and batch the hash diff held by most rows wins, ties going to the
    smallest hash; the stored values are the smallest attribute tuple (NULLs
    last) among rows with that hash, and the record source the smallest.
    Returns ``key, _load_date, hash_diff, record_source`` and the attributes.
    """
    return winners_from_counts(hash_counts(keyed, sat), sat)


def versions_from_winners(winners: DataFrame, sat: Satellite) -> DataFrame:
    """Versions with end dates from one winning row per key and batch."""
    versions = start_versions(winners, sat.key)
    w = Window.partitionBy(sat.key).orderBy(BATCH)
    closed = versions.withColumn(LOAD_END_DATE, F.lead(BATCH).over(w))
    return satellite_shape(closed, sat, with_end=True)


def placed_versions(counted: DataFrame, sat: Satellite) -> DataFrame:
    """Satellite history of keyed rows that stand for ``ROWS`` feed rows each and are placed by the satellite's key.

    Everything is grouped and ordered by that key first, so nothing is exchanged.
    """
    return versions_from_winners(_winners(hash_counts(counted, sat, F.sum(ROWS)), sat), sat)


def merge_hub_rows(rows: DataFrame, hub: Hub) -> DataFrame:
    """Combine hub rows loaded separately: smallest spelling, earliest load and its source."""
    first = F.min(F.struct(F.col(LOAD_DATE).alias("ld"), F.col(RECORD_SOURCE).alias("rs"))).alias("_first")
    return rows.groupBy(hub.key).agg(F.min(hub.business_key).alias(hub.business_key), first).select(
        hub.key, hub.business_key, F.col("_first.ld").alias(LOAD_DATE), F.col("_first.rs").alias(RECORD_SOURCE))


def earlier_loads(fresh: DataFrame, stored: DataFrame, key: str, *units: list[str]) -> DataFrame:
    """Rows of hubs and links that new feed rows add or change, given what they make alone and what is stored for their keys.

    Each unit of columns takes its smallest values, so only new keys and keys that
    have now come in an earlier batch give a row. ``REPLACES`` marks the latter.
    """
    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(key, *[F.struct(*unit).alias(f"{name}{i}") for i, unit in enumerate(units)])

    both = packed(fresh, "_new").join(packed(stored, "_old"), key, "left")
    changed = F.col("_old0").isNull()
    for i in range(len(units)):
        changed = changed | (F.col(f"_new{i}") < F.col(f"_old{i}"))
    least = both.where(changed).select(key, F.col("_old0").isNotNull().alias(REPLACES), *[F.least(f"_new{i}", f"_old{i}").alias(f"_{i}") for i in range(len(units))])
    columns = {c: F.col(f"_{i}.{c}") for i, unit in enumerate(units) for c in unit} | {key: F.col(key)}
    return least.select(*[columns[c].alias(c) for c in stored.columns], REPLACES)


def continued_versions(keyed: DataFrame, stored: DataFrame, sat: Satellite, since: Column | None) -> DataFrame:
    """Satellite history of some keys from what is stored for them and all their feed rows from the batch ``since`` on.

    New rows change no version that began before their first batch, so those are taken
    over as they are stored. ``since`` is None if ``keyed`` has the rows of all batches.
    ``REPLACES`` marks the rows of keys that are stored already.
    """
    attributes = {source: F.col(name) for name, source in sat.attributes}
    columns = [sat.key, BATCH, HASH_DIFF, RECORD_SOURCE, *attributes]
    known = stored.withColumns({BATCH: F.col(LOAD_DATE), **attributes})
    earlier = F.lit(False) if since is None else F.coalesce(F.col(BATCH) < since, F.lit(False))
    rows = batch_winners(keyed, sat).select(*columns, F.lit(False).alias("_stored")).unionByName(known.select(*columns, F.lit(True).alias("_stored")))
    rows = rows.withColumn(REPLACES, F.max("_stored").over(Window.partitionBy(sat.key))).where(~F.col("_stored") | earlier)
    return versions_from_winners(rows, replace(sat, attributes=(*sat.attributes, (REPLACES, REPLACES))))


def single_row_batches(keyed: DataFrame, sat: Satellite) -> DataFrame:
    """Like ``batch_winners`` for feeds that hold at most one row per key and batch."""
    return keyed.select(sat.key, BATCH, F.col(sat.hash_diff).alias(HASH_DIFF),
                        F.col(SOURCE).alias(RECORD_SOURCE), *sat.order_sources)


def start_versions(winners: DataFrame, key: str) -> DataFrame:
    """Keep the batches whose winning hash diff differs from the key's previous batch.

    A value that returns to an older state (A, B, A) starts a new version.
    """
    w = Window.partitionBy(key).orderBy(BATCH)
    prev = F.lag(HASH_DIFF).over(w)
    return winners.withColumn("_prev", prev).where(F.col("_prev").isNull() | (F.col("_prev") != F.col(HASH_DIFF))).drop("_prev")


def satellite_shape(rows: DataFrame, sat: Satellite, with_end: bool) -> DataFrame:
    """Project winner rows to the stored satellite layout."""
    end = F.col(LOAD_END_DATE) if with_end else F.lit(None).cast("timestamp_ntz")
    attrs = []
    for name, src in sat.attributes:
        col = F.col(src)
        if name in sat.types:
            col = col.cast(sat.types[name])
        attrs.append(col.alias(name))
    return rows.select(
        F.col(sat.key), F.col(BATCH).alias(LOAD_DATE), end.alias(LOAD_END_DATE),
        F.col(HASH_DIFF), F.col(RECORD_SOURCE), *attrs,
    )


def satellite_rows(keyed: DataFrame, sat: Satellite, *, history: bool, one_row_per_batch: bool = False) -> DataFrame:
    """Satellite rows of a keyed feed.

    ``history=False`` treats the feed as one batch (one open row per key);
    ``history=True`` versions each key across batches and derives end dates.
    """
    winners = single_row_batches(keyed, sat) if one_row_per_batch else batch_winners(keyed, sat)
    if not history:
        return satellite_shape(winners, sat, with_end=False)
    return versions_from_winners(winners, sat)


def latest_versions(stored: DataFrame, key: str) -> DataFrame:
    """The latest stored hash diff of each key (one row per key)."""
    return stored.groupBy(key).agg(F.max_by(HASH_DIFF, LOAD_DATE).alias("_latest_hd"),
                                   F.max(LOAD_DATE).alias("_latest_ld"))


def changed_versions(batch_winners_df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Batch rows that are new keys or differ from the key's latest stored version."""
    touched = stored.join(batch_winners_df.select(key).distinct(), key, "left_semi")
    latest = latest_versions(touched, key)
    joined = batch_winners_df.join(latest, key, "left")
    return joined.where(F.col("_latest_hd").isNull() | (F.col("_latest_hd") != F.col(HASH_DIFF))).drop(
        "_latest_hd", "_latest_ld")
