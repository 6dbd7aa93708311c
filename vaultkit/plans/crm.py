"""Master-data change feeds (CRM customers, catalog products) and multi-source hubs.

A change feed carries one full record per change, stamped with when the
change took effect (``changed_at``) and when it reached the warehouse
(``ingested_at``).  History is ordered by effective time, so a row that
arrives late still lands in its place; per key and effective time the
record ingested last wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.functions.keys import delimited_hash_diff, hash_key
from vaultkit.model import Hub
from vaultkit.operators import vault as V
from vaultkit.operators.history import current, derive_end_dates
from vaultkit.plans import wide as W
from vaultkit.sources.feeds import read_customer_updates, read_order_lines, read_product_updates
from vaultkit.sources.store import VaultStore, fresh_store

# Customer hub fed from both the order-line feed and the CRM feed.
MULTI_SOURCE_HUB = Hub("hub_customer", "hub_customer_id", "customer_id", "customer_id", 255)

CUSTOMER_ATTRIBUTES = ["customer_name", "segment", "country", "region", "state", "city", "postal_code"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "sub_category"]


def change_feed_versions(feed: DataFrame, business_key: str, hub_key: str, attributes: list[str],
                         source: str) -> DataFrame:
    """Full history of a change feed.

    Exact repeats count once; per key and ``changed_at`` the record ingested
    last survives (then the smallest hash diff); a surviving record starts a
    version when its hash diff differs from the previous surviving record's.
    Rows are placed by key once, and the three windows share that placement.
    """
    rows = (feed.dropDuplicates()
            .withColumn("hash_diff", delimited_hash_diff(*attributes))
            .repartition(business_key))
    attr_order = [c for a in attributes for c in (F.col(a).isNull(), F.col(a))]
    pick = Window.partitionBy(business_key, "changed_at").orderBy(
        F.col("ingested_at").desc(), F.col("hash_diff"), *attr_order)
    survivors = rows.withColumn("_rank", F.row_number().over(pick)).where(F.col("_rank") == 1)
    by_time = Window.partitionBy(business_key).orderBy("changed_at")
    starts = survivors.withColumn("_prev", F.lag("hash_diff").over(by_time)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_diff")))
    versions = starts.withColumn("load_end_date", F.lead("changed_at").over(by_time))
    return versions.select(
        business_key, hash_key(business_key).alias(hub_key), F.col("changed_at").alias("load_date"),
        "load_end_date", *attributes, "hash_diff", F.lit(source).alias("record_source"))


def customer_versions(feed: DataFrame) -> DataFrame:
    return change_feed_versions(feed, "customer_id", "hub_customer_id", CUSTOMER_ATTRIBUTES, "crm")


def product_versions(feed: DataFrame) -> DataFrame:
    return change_feed_versions(feed, "product_id", "hub_product_id", PRODUCT_ATTRIBUTES, "pim")


def load_change_feed(store: VaultStore, changes: DataFrame, versions_of: Callable[[DataFrame], DataFrame],
                     hub_name: str, hub_key: str, business_key: str, log_name: str) -> DataFrame:
    """Append change rows to their log, add unseen keys to the hub and return the full history.

    The history is derived from all stored rows on read, so a row that arrives
    in a later load than its successors still lands in its place, and rows
    appended twice by a retried load count once.
    """
    store.create(log_name, changes.schema)
    store.append(log_name, changes)
    versions = versions_of(store.read(log_name))
    hub_rows = (versions.groupBy(hub_key).agg(F.min(business_key).alias(business_key),
                                              F.min("load_date").alias("load_date"),
                                              F.min("record_source").alias("record_source")))
    store.create(hub_name, hub_rows.schema)
    store.append(hub_name, hub_rows.join(store.read(hub_name).select(hub_key), hub_key, "left_anti"))
    return versions


def crm_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CRM customer feed into the customer hub and a full-history satellite."""
    store = fresh_store(spark, "crm-load")
    return load_change_feed(store, read_customer_updates(spark, folder), customer_versions,
                            "hub_customer", "hub_customer_id", "customer_id", "customer_changes")


def catalog_product_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product catalog feed into the product hub and a full-history satellite."""
    store = fresh_store(spark, "catalog-load")
    return load_change_feed(store, read_product_updates(spark, folder), product_versions,
                            "hub_product", "hub_product_id", "product_id", "product_changes")


def sat_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """End dates derived for CRM versions stored insert-only (type 2 history)."""
    stored = customer_versions(read_customer_updates(spark, folder)).select(
        "hub_customer_id", "load_date", "hash_diff")
    return derive_end_dates(stored, "hub_customer_id").select("hub_customer_id", "load_date", "load_end_date",
                                                              "hash_diff")


def hub_multi_source(spark: SparkSession, folder: str) -> DataFrame:
    """One customer hub fed by the order-line feed and the CRM feed.

    Each key records the earliest load time across both sources and the
    source of the row at that time.
    """
    lines = W.accepted_rows(read_order_lines(spark, folder)).select(
        "customer_id", F.col("extract_ts").alias(V.BATCH), F.col("record_source").alias(V.SOURCE))
    crm = read_customer_updates(spark, folder).select(
        "customer_id", F.col("changed_at").alias(V.BATCH), F.lit("crm").alias(V.SOURCE))
    both = lines.unionByName(crm).withColumn("hub_customer_id", hash_key("customer_id"))
    return V.hub_rows(both, MULTI_SOURCE_HUB)


def _plain(c: Column) -> Column:
    """Text as sources are compared by: without outer spaces, in one case."""
    return F.upper(F.trim(c))


def reconcile_customer_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose current record differs between the CRM and the order feed, or whom only one of them knows.

    ``differing`` names the attributes whose values differ apart from case and
    outer spaces; it is empty where one source lacks the customer.
    """
    record = F.struct(*CUSTOMER_ATTRIBUTES)
    crm = current(customer_versions(read_customer_updates(spark, folder))).groupBy("hub_customer_id").agg(
        F.min("customer_id").alias("crm_id"), F.min_by(record, "customer_id").alias("crm"))
    t = W.wide_tables(spark, folder, materialize=True, tables=["hub_customer_wide", "sat_customer_wide", "sat_customer_location_wide"])
    parts = [current(t[name]).drop("load_date", "load_end_date", "hash_diff", "record_source")
             for name in ("sat_customer_wide", "sat_customer_location_wide")]
    orders = (t["hub_customer_wide"].select("hub_customer_id", F.col("customer_id").alias("orders_id"))
              .join(parts[0], "hub_customer_id").join(parts[1], "hub_customer_id")
              .select("hub_customer_id", "orders_id", record.alias("orders")))
    both = crm.join(orders, "hub_customer_id", "full")
    known = F.col("crm").isNotNull() & F.col("orders").isNotNull()
    names = [F.when(known & ~_plain(F.col(f"crm.{a}")).eqNullSafe(_plain(F.col(f"orders.{a}"))), F.lit(a)) for a in sorted(CUSTOMER_ATTRIBUTES)]
    return both.select(
        "hub_customer_id", F.least("crm_id", "orders_id").alias("customer_id"), F.col("crm").isNotNull().alias("in_crm"),
        F.col("orders").isNotNull().alias("in_orders"), F.array_compact(F.array(*names)).alias("differing"),
    ).where("NOT in_crm OR NOT in_orders OR size(differing) > 0")
