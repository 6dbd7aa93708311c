"""Audit jobs over the narrow and wide vaults and their feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.functions.keys import hash_key, normalise
from vaultkit.model import HASH_LENGTH, Hub, Link, Satellite
from vaultkit.operators import audit as A
from vaultkit.operators import vault as V
from vaultkit.plans import narrow as N
from vaultkit.plans import wide as W
from vaultkit.retail import WIDE_MODEL, key_wide
from vaultkit.sources.feeds import read_customer_updates, read_narrow, read_order_lines, read_product_updates
from vaultkit.sources.store import stored

# Hub tables of the narrow model with their hash key and business key text.
NARROW_HUB_KEYS = (
    ("hub_customer", "hub_customer_id", "bk_customer"),
    ("hub_product", "hub_product_id", "bk_product"),
    ("hub_order", "hub_order_id", "bk_order"),
)

# Narrow satellites with their key and the attribute values the original load stored.
NARROW_SAT_VALUES = (
    ("sat_customer", "hub_customer_id", ["segment"]),
    ("sat_customer_location", "hub_customer_id", ["country", "region", "state", "city", "zip_value"]),
    ("sat_product", "hub_product_id", ["category", "sub_category"]),
    ("sat_order", "hub_order_id", ["ship_mode"]),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Primary keys the original narrow load would store more than once.

    That load kept one hub row per distinct raw key text and one satellite
    row per distinct key and attribute values, so spellings differing in
    case or outer spaces, and attributes outside the key, duplicate keys.
    """
    keyed = N.keyed_rows(read_narrow(spark, folder), N.DEFAULT_LOAD_TIME, N.DEFAULT_SOURCE)
    hubs = [(table, key, [text]) for table, key, text in NARROW_HUB_KEYS]
    return A.several_values(A.audited_keys(keyed, [*hubs, *NARROW_SAT_VALUES]), "copies")


def audit_hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hub hash keys shared by two or more distinct business key texts."""
    keyed = N.keyed_rows(read_narrow(spark, folder), N.DEFAULT_LOAD_TIME, N.DEFAULT_SOURCE)
    return A.spelling_clashes(A.audited_keys(keyed, [(table, key, [text]) for table, key, text in NARROW_HUB_KEYS]))


WIDE_SAT_HASHES = (
    ("sat_customer_wide", "hub_customer_id", "hd_customer"),
    ("sat_customer_location_wide", "hub_customer_id", "hd_location"),
    ("sat_product_wide", "hub_product_id", "hd_product"),
    ("sat_order_wide", "hub_order_id", "hd_order"),
    ("sat_order_product_wide", "link_order_product_id", "hd_line"),
)


def audit_sat_conflicts(spark: SparkSession, folder: str, load_time: str = N.DEFAULT_LOAD_TIME) -> DataFrame:
    """Satellite keys receiving different hash diffs at one load time, in both models."""
    narrow = N.keyed_rows(read_narrow(spark, folder), load_time, N.DEFAULT_SOURCE)
    wide = W.accepted_rows(read_order_lines(spark, folder)).transform(key_wide).withColumn(V.BATCH, F.col("extract_ts"))
    conflicts = A.several_hashes(narrow, [("sat_customer_location", "hub_customer_id", "hd_location")], "hash_diffs", V.BATCH).unionByName(
        A.several_hashes(wide, WIDE_SAT_HASHES, "hash_diffs", V.BATCH))
    return conflicts.withColumnRenamed(V.BATCH, "load_date")


def audit_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys that per-extract loads without a stored-key check would insert twice or more."""
    w = W.accepted_rows(read_order_lines(spark, folder))
    keys = A.audited_keys(w, [(hub.name, hub.business_key, ["extract_ts"]) for hub in WIDE_MODEL.hubs])
    return A.several_values(keys.withColumnRenamed("hash_key", "business_key"), "copies")


def audit_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Child keys whose parent is missing when hubs are fed by separate sources.

    ``line_product``: products on accepted order lines absent from the
    product catalog feed.  ``crm_customer``: CRM customers absent from the
    customer hub built from order lines.
    """
    w = W.accepted_lines(read_order_lines(spark, folder)).withColumn("hash_key", hash_key("product_id"))
    catalog = read_product_updates(spark, folder).select(hash_key("product_id").alias("hash_key"))
    line_product = A.orphans(w, catalog, "hash_key").groupBy("hash_key").agg(
        F.min("product_id").alias("business_key"), F.count(F.lit(1)).alias("rows"))
    crm = read_customer_updates(spark, folder).distinct().withColumn("hash_key", hash_key("customer_id"))
    hub = W.accepted_rows(read_order_lines(spark, folder)).select(hash_key("customer_id").alias("hash_key"))
    crm_customer = A.orphans(crm, hub, "hash_key").groupBy("hash_key").agg(
        F.min("customer_id").alias("business_key"), F.count(F.lit(1)).alias("rows"))
    return (line_product.select(F.lit("line_product").alias("relation"), "hash_key", "business_key", "rows")
            .unionByName(crm_customer.select(F.lit("crm_customer").alias("relation"), "hash_key",
                                             "business_key", "rows")))


def column_rules(name: str, columns: list[str]) -> tuple[list[str], dict[str, int]]:
    """Declared not-null columns and text limits of one wide table."""
    spec = WIDE_MODEL.spec(name)
    hashes = [c for c in columns if c.endswith("_id") and c.startswith(("hub_", "link_"))] + (
        ["hash_diff"] if "hash_diff" in columns else [])
    business = [h.business_key for h in WIDE_MODEL.hubs if h.business_key in columns and name.startswith("hub_")]
    not_null = hashes + business + [c for c in ("load_date", "record_source") if c in columns]
    limits = {c: HASH_LENGTH for c in hashes}
    limits.update({c: n for c, n in WIDE_MODEL.max_lengths.items() if c in columns})
    if name.startswith("hub_"):
        limits[spec.business_key] = spec.max_length
    return not_null, limits


def _breaks_rule(name: str) -> Column:
    """Whether a line has a value that breaks a rule of the table, if the table takes it over.

    Hash columns are left out: they are digests of texts that are never null.
    """
    spec = WIDE_MODEL.spec(name)
    sources = {"load_date": "extract_ts", "record_source": "record_source"}
    if isinstance(spec, Satellite):
        sources |= dict(spec.attributes)
    elif isinstance(spec, Hub):
        sources[spec.business_key] = spec.source
    not_null, limits = column_rules(name, list(sources))
    broken = [F.col(sources[c]).isNull() for c in not_null if c in sources]
    broken += [F.coalesce(F.length(sources[c]) > n, F.lit(False)) for c, n in limits.items() if c in sources]
    return reduce(Column.__or__, broken)


def _key_texts(name: str) -> list[Column]:
    """What tells the keys of a table apart, made from a line without hashing."""
    spec = WIDE_MODEL.spec(name)
    if name in (W.LINES, W.LINE_MEASURES):
        return [F.col("row_id")]
    parents = spec.parents if isinstance(spec, Link) else (spec.key,)
    return [normalise(hub.source) for hub in WIDE_MODEL.hubs if hub.key in parents]


def audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the declared not-null rules and text limits, per wide table and column.

    All values in a table come from lines of the row's key. So every line is checked
    first, and a table is built for the keys that have a line at fault; the rows
    of other keys cannot break a rule. That way hardly any line is exchanged.
    """
    names = WIDE_MODEL.table_names()
    raw = read_order_lines(spark, folder)
    cols = [c for c in raw.columns if c in {*W.LINE_KEY, "order_id", "record_source", *W.feed_columns(WIDE_MODEL, names)}]
    faults = F.array_compact(F.array(*[F.when(_breaks_rule(name), F.lit(name)) for name in names]))
    lines = stored(W.accepted_rows(raw).select(*cols, faults.alias("_faults")), "checked-lines")
    # Written for its size, so that few keys are sent to the lines and not the other way round.
    at_fault = stored(lines.where(F.size("_faults") > 0), "lines-at-fault")
    unread = {f.name: F.lit(None).cast(f.dataType) for f in raw.schema if f.name not in cols}
    parts = []
    for name in names:
        texts = {f"_key{i}": text for i, text in enumerate(_key_texts(name))}
        faulty = at_fault.where(F.array_contains("_faults", name)).select(*[text.alias(c) for c, text in texts.items()])
        own = lines.withColumns(texts).join(faulty, list(texts), "left_semi").select(*cols)
        table = W.WideTables.of_lines(W.distinct_by_order(own.withColumns(unread)))[name]
        parts.append(A.column_violations(table, name, *column_rules(name, table.columns)))
    return _union(parts)


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that landed after a newer extract had already started landing.

    Only the first arrival of each extract matters: a row is late when some
    extract newer than its own first arrived before the row did.  The
    per-row test is an equi-join with a table of one row per extract; the
    newest extract seen before a late row comes from an as-of lookup bucketed
    by day (the newest extract of all earlier days, plus same-day arrivals
    before the row), so nothing is broadcast unchecked and no row is paired
    with every extract.
    """
    rows = W.distinct_lines(read_order_lines(spark, folder)).select("row_id", "extract_ts", "received_at")
    first = rows.groupBy("extract_ts").agg(F.min("received_at").alias("first_arrival"))
    # One row per extract: the earliest arrival of any newer extract.
    later = Window.orderBy(F.col("extract_ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = first.select("extract_ts", F.min("first_arrival").over(later).alias("newer_arrival"))
    late = (rows.join(bounds, "extract_ts").where(F.col("received_at") > F.col("newer_arrival"))
            .drop("newer_arrival").withColumn("day", F.to_date("received_at")))
    arrivals = first.select(F.col("extract_ts").alias("other_extract"), "first_arrival",
                            F.to_date("first_arrival").alias("day"))
    # Newest extract that first arrived on any earlier day, for every day that
    # has an arrival or a late row (one row per day).
    per_day = arrivals.groupBy("day").agg(F.max("other_extract").alias("day_max"))
    days = late.select("day").union(arrivals.select("day")).distinct().join(per_day, "day", "left")
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior = days.select("day", F.max("day_max").over(earlier).alias("prior_max"))
    same_day = (late.join(arrivals, "day").where(F.col("first_arrival") < F.col("received_at"))
                .groupBy("row_id", "extract_ts", "received_at").agg(F.max("other_extract").alias("same_max")))
    with_prior = late.join(prior, "day", "left")
    out = with_prior.join(same_day, ["row_id", "extract_ts", "received_at"], "left")
    return out.select("row_id", "extract_ts", "received_at",
                      F.greatest("prior_max", "same_max").alias("newest_extract_before"))
