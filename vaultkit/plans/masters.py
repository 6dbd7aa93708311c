"""Customers as a whole: what the CRM and the order feed know of them, put together.

Both jobs start from the versions that the two sources have of a customer and
reduce them per customer, so neither joins on time ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.operators import vault as V
from vaultkit.plans.crm import customer_versions
from vaultkit.plans.wide import WideTables, wide_tables
from vaultkit.sources.feeds import read_customer_updates
from vaultkit.sources.store import stored

ADDRESS = ("country", "region", "state", "city", "postal_code")
ORDER_TABLES = ["hub_customer_wide", "sat_customer_wide", "sat_customer_location_wide"]


def _sources(spark: SparkSession, folder: str) -> tuple[WideTables, DataFrame]:
    """The order feed's customer tables and the versions of the CRM."""
    crm = stored(customer_versions(read_customer_updates(spark, folder)), "crm-versions")
    return wide_tables(spark, folder, materialize=True, tables=ORDER_TABLES), crm


def known_customers(orders: DataFrame, crm: DataFrame) -> DataFrame:
    """Every customer of either source with its id and the time it was first heard of."""
    columns = ["hub_customer_id", "customer_id", "load_date"]
    return orders.select(columns).unionByName(crm.select(columns)).groupBy("hub_customer_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("load_date").alias("load_date"))


def master_records(customers: DataFrame, versions: DataFrame) -> DataFrame:
    """The newest known name, segment and address of each customer, each with its source.

    ``versions`` has hub_customer_id, load_date, from_crm, customer_name, segment
    and address. A value is known if it is neither NULL nor blank, an address if its
    city is. The CRM wins where both sources have a value of the same time.
    """

    def newest(value: str, known: str) -> Column:
        candidate = F.struct("load_date", "from_crm", F.col(value).alias("value"))
        return F.max(F.when(F.trim(known) != "", candidate)).alias(value)

    best = versions.groupBy("hub_customer_id").agg(
        newest("customer_name", "customer_name"), newest("segment", "segment"), newest("address", "address.city"))

    def source(part: str) -> Column:
        return F.when(F.col(part).isNotNull(), F.when(F.col(f"{part}.from_crm"), "crm").otherwise("orders"))

    return customers.join(best, "hub_customer_id", "left").select(
        "hub_customer_id", "customer_id", F.col("customer_name.value").alias("customer_name"), F.col("segment.value").alias("segment"),
        *[F.col(f"address.value.{c}").alias(c) for c in ADDRESS],
        source("customer_name").alias("name_source"), source("segment").alias("segment_source"), source("address").alias("address_source"))


def customer_master_record(spark: SparkSession, folder: str) -> DataFrame:
    """Write one best record per customer from the CRM and the order feed, and return it."""
    t, crm = _sources(spark, folder)
    address = F.struct(*ADDRESS).alias("address")
    versions = (
        crm.select("hub_customer_id", "load_date", "customer_name", "segment", address, F.lit(True).alias("from_crm"))
        .unionByName(t["sat_customer_wide"].select("hub_customer_id", "load_date", "customer_name", "segment", F.lit(False).alias("from_crm")), True)
        .unionByName(t["sat_customer_location_wide"].select("hub_customer_id", "load_date", address, F.lit(False).alias("from_crm")), True))
    return stored(master_records(known_customers(t["hub_customer_wide"], crm), versions), "customer-master")


def versions_in_force(moments: DataFrame, key: str, at: str, satellites: dict[str, DataFrame]) -> DataFrame:
    """For every row of ``moments`` (key, at): when the version in force then began, one column per satellite.

    The versions of all satellites and the moments are merged in time order, and the
    last start of each satellite is carried forward: one sort per key serves them all.
    """
    merged = moments.select(key, at, F.lit(True).alias("_asked"))
    for name, versions in satellites.items():
        starts = versions.select(key, F.col("load_date").alias(at), F.col("load_date").alias(name), F.lit(False).alias("_asked"))
        merged = merged.unionByName(starts, allowMissingColumns=True)
    # A version that begins at the very moment is already in force.
    so_far = Window.partitionBy(key).orderBy(at, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.select(key, at, "_asked", *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in satellites])
    return carried.where("_asked").drop("_asked")


def customer_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write the point-in-time table of all customers at the start of each month, and return it.

    It covers the months that begin between the first and the last extract. A
    customer appears from the first month after either source knew it.
    """
    t, crm = _sources(spark, folder)
    first, last = t.keyed.agg(F.min(V.BATCH).cast("string"), F.max(V.BATCH).cast("string")).first()
    span = [F.lit(x).cast("timestamp_ntz") for x in (first, last)]
    months = F.sequence(F.trunc(span[0], "MM"), span[1].cast("date"), F.expr("INTERVAL 1 MONTH"))
    moments = known_customers(t["hub_customer_wide"], crm).select(
        "hub_customer_id", "load_date", F.explode(F.transform(months, lambda m: m.cast("timestamp_ntz"))).alias("snapshot_at"),
    ).where((F.col("snapshot_at") >= span[0]) & (F.col("load_date") <= F.col("snapshot_at")))
    satellites = {"core_from": t["sat_customer_wide"], "location_from": t["sat_customer_location_wide"], "crm_from": crm}
    return stored(versions_in_force(moments, "hub_customer_id", "snapshot_at", satellites), "customer-point-in-time")
