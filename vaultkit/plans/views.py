"""Business views over the current rows of the narrow vault, and the reports built on them.

Views are lazy functions of the table frames, whether those frames are read
from a store or computed straight from a feed, so Catalyst inlines them into
each report and prunes columns and pushes filters into the scans.  Each
satellite is filtered to its current rows *before* it is joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.functions.measures import typed_measures
from vaultkit.operators.history import current
from vaultkit.plans import narrow as N
from vaultkit.plans.wide import read_vault_table
from vaultkit.retail import NARROW_MODEL
from vaultkit.sources.feeds import read_narrow
from vaultkit.sources.store import VaultStore, fresh_store

Tables = Mapping[str, DataFrame]


def current_customers(t: Tables) -> DataFrame:
    hub = t["hub_customer"].select("hub_customer_id", "customer_id", F.col("load_date").alias("hub_load_date"))
    core = current(t["sat_customer"]).select("hub_customer_id", "customer_name", "segment",
                                             F.col("load_date").alias("sat_load_date"))
    loc = current(t["sat_customer_location"]).select("hub_customer_id", "country", "region", "state", "city",
                                                     "postal_code")
    return hub.join(core, "hub_customer_id").join(loc, "hub_customer_id", "left").select(
        "hub_customer_id", "customer_id", "customer_name", "segment", "country", "region", "state", "city",
        "postal_code", "hub_load_date", "sat_load_date")


def current_products(t: Tables) -> DataFrame:
    hub = t["hub_product"].select("hub_product_id", "product_id", F.col("load_date").alias("hub_load_date"))
    sat = current(t["sat_product"]).select("hub_product_id", "product_name", "category", "sub_category",
                                           F.col("load_date").alias("sat_load_date"))
    return hub.join(sat, "hub_product_id").select("hub_product_id", "product_id", "product_name", "category",
                                                  "sub_category", "hub_load_date", "sat_load_date")


def current_orders(t: Tables) -> DataFrame:
    orders = t["hub_order"].select("hub_order_id", "order_id", F.col("load_date").alias("hub_load_date")).join(
        current(t["sat_order"]).select("hub_order_id", "ship_mode", F.col("load_date").alias("sat_load_date")),
        "hub_order_id")
    customers = t["hub_customer"].select("hub_customer_id", "customer_id").join(
        current(t["sat_customer"]).select("hub_customer_id", "customer_name", "segment"), "hub_customer_id")
    link = t["link_order_customer"].select("hub_order_id", "hub_customer_id")
    return link.join(orders, "hub_order_id").join(customers, "hub_customer_id").select(
        "hub_order_id", "order_id", "ship_mode", "customer_id", "customer_name", "segment",
        "hub_load_date", "sat_load_date")


def order_details(t: Tables) -> DataFrame:
    """One row per loaded line with its order, product and current measures."""
    orders = t["hub_order"].select("hub_order_id", "order_id").join(
        current(t["sat_order"]).select("hub_order_id", "ship_mode"), "hub_order_id")
    products = t["hub_product"].select("hub_product_id", "product_id").join(
        current(t["sat_product"]).select("hub_product_id", "product_name", "category", "sub_category"),
        "hub_product_id")
    measures = current(t["sat_order_product"]).select("link_order_product_id", "quantity", "sales", "discount",
                                                      "profit")
    lines = t["link_order_product"].select("link_order_product_id", "hub_order_id", "hub_product_id", "row_id")
    return (lines.join(measures, "link_order_product_id").join(orders, "hub_order_id")
            .join(products, "hub_product_id")
            .select("order_id", "ship_mode", "product_id", "product_name", "category", "sub_category",
                    "quantity", "sales", "discount", "profit", "row_id"))


def line_details(t: N.NarrowTables) -> DataFrame:
    """``order_details`` without line numbers, for reports that aggregate over lines."""
    orders = t["hub_order"].select("hub_order_id", "order_id").join(
        current(t["sat_order"]).select("hub_order_id", "ship_mode"), "hub_order_id")
    products = t["hub_product"].select("hub_product_id", "product_id").join(
        current(t["sat_product"]).select("hub_product_id", "product_name", "category", "sub_category"),
        "hub_product_id")
    return t.line_measures().join(orders, "hub_order_id").join(products, "hub_product_id")


# -- reports over the views ---------------------------------------------------------
def category_sales(details: DataFrame) -> DataFrame:
    return (details.groupBy("category", "sub_category")
            .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"))
            .orderBy(F.col("total_profit").desc_nulls_first()))


def category_orders(details: DataFrame) -> DataFrame:
    return details.groupBy("category").agg(
        F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"),
        F.count_distinct("order_id").alias("num_orders"))


def stored_tables(store: VaultStore) -> Tables:
    """The tables of a loaded narrow vault, for any view or report of this module."""
    return {name: read_vault_table(store, name, NARROW_MODEL) for name in NARROW_MODEL.table_names()}


def _tables(spark: SparkSession, folder: str, load_time: str, source: str) -> Tables:
    return N.narrow_tables(read_narrow(spark, folder), load_time, source)


def v_current_customers(spark: SparkSession, folder: str, load_time: str = N.DEFAULT_LOAD_TIME,
                        source: str = N.DEFAULT_SOURCE) -> DataFrame:
    return current_customers(_tables(spark, folder, load_time, source))


def v_current_products(spark: SparkSession, folder: str, load_time: str = N.DEFAULT_LOAD_TIME,
                       source: str = N.DEFAULT_SOURCE) -> DataFrame:
    return current_products(_tables(spark, folder, load_time, source))


def v_current_orders(spark: SparkSession, folder: str, load_time: str = N.DEFAULT_LOAD_TIME,
                     source: str = N.DEFAULT_SOURCE) -> DataFrame:
    return current_orders(_tables(spark, folder, load_time, source))


def v_order_details(spark: SparkSession, folder: str, load_time: str = N.DEFAULT_LOAD_TIME,
                    source: str = N.DEFAULT_SOURCE) -> DataFrame:
    return order_details(_tables(spark, folder, load_time, source))


def category_partials(keyed: DataFrame) -> DataFrame:
    """Line measures summed per product key and category spelling (a mergeable partial)."""
    lines = keyed.select("hub_product_id", "category", "sub_category", *typed_measures())
    return lines.groupBy("hub_product_id", "category", "sub_category").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.sum("quantity").alias("quantity"))


def category_sales_from_partials(partials: DataFrame) -> DataFrame:
    """The category report from partial sums: each product key takes its smallest spelling.

    Equal to summing ``order_details`` per category: every accepted line has
    an order key with a current order row, so the order joins keep every
    line, and the product satellite stores the smallest spelling of a key.
    """
    products = partials.groupBy("hub_product_id").agg(
        F.min(F.struct("category", "sub_category")).alias("_s"),
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.sum("quantity").alias("quantity"))
    spelled = products.select("_s.category", "_s.sub_category", "sales", "profit", "quantity")
    return (spelled.groupBy("category", "sub_category")
            .agg(F.sum("sales").cast("decimal(25,2)").alias("total_sales"),
                 F.sum("profit").cast("decimal(25,2)").alias("total_profit"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"))
            .orderBy(F.col("total_profit").desc_nulls_first()))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales, profit and quantity per category and sub-category, highest profit first.

    The feed is read once: lines are summed per product key and spelling
    with map-side partial aggregation, and only those small partials meet
    the product spelling.
    """
    keyed = N.keyed_rows(read_narrow(spark, folder), N.DEFAULT_LOAD_TIME, N.DEFAULT_SOURCE)
    return category_sales_from_partials(category_partials(keyed))


def category_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and exact distinct orders per category."""
    return category_orders(line_details(_tables(spark, folder, N.DEFAULT_LOAD_TIME, N.DEFAULT_SOURCE)))


def customer_lookup(spark: SparkSession, folder: str, customer_id: str | None = None) -> DataFrame:
    """Current record of one customer by its exact business key.

    Without a key, the smallest stored business key is looked up, so the
    report always exercises a real key.
    """
    view = current_customers(_tables(spark, folder, N.DEFAULT_LOAD_TIME, N.DEFAULT_SOURCE))
    if customer_id is None:
        first = view.agg(F.min("customer_id")).first()[0]
        customer_id = first if first is not None else ""
    return view.where(F.col("customer_id") == F.lit(customer_id))


def order_drilldown(spark: SparkSession, folder: str, order_id: str | None = None) -> DataFrame:
    """Lines of one order in row id order; without a key, the smallest order key."""
    details = order_details(_tables(spark, folder, N.DEFAULT_LOAD_TIME, N.DEFAULT_SOURCE))
    if order_id is None:
        first = details.agg(F.min("order_id")).first()[0]
        order_id = first if first is not None else ""
    return details.where(F.col("order_id") == F.lit(order_id)).orderBy("row_id")


def vault_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three hubs and the line satellite after a narrow load."""
    t = _tables(spark, folder, N.DEFAULT_LOAD_TIME, N.DEFAULT_SOURCE)
    parts = [t[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name in ("hub_customer", "hub_product", "hub_order", "sat_order_product")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_vault_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into a fresh vault and compare the order details read from it with the staged rows."""
    raw = read_narrow(spark, folder)
    store = fresh_store(spark, "narrow-reconcile")
    N.load_narrow(spark, raw, store)
    return reconcile(N.accepted_narrow(raw), order_details(stored_tables(store)))


def reconcile(accepted_rows: DataFrame, details: DataFrame) -> DataFrame:
    """Line counts and measure totals of accepted staging rows against those of the order details view."""
    staged = accepted_rows.select(*typed_measures())

    def totals(df: DataFrame, side: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).cast("decimal(25,2)").alias("lines"),
            F.sum("quantity").cast("decimal(25,2)").alias("quantity"),
            F.sum("sales").cast("decimal(25,2)").alias("sales"),
            F.sum("profit").cast("decimal(25,2)").alias("profit"),
        ).select(F.expr("stack(4, 'lines', lines, 'quantity', quantity, 'sales', sales, 'profit', profit)")
                 .alias("measure", side))

    both = totals(staged, "staged").join(totals(details, "vault"), "measure")
    return both.select("measure", "staged", "vault",
                       F.col("staged").eqNullSafe(F.col("vault")).alias("matches"))


def audit_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Narrow order keys that the order-customer link ties to several customers."""
    t = _tables(spark, folder, N.DEFAULT_LOAD_TIME, N.DEFAULT_SOURCE)
    multi = (t["link_order_customer"].groupBy("hub_order_id")
             .agg(F.count_distinct("hub_customer_id").alias("customers")).where(F.col("customers") >= 2))
    return multi.join(t["hub_order"].select("hub_order_id", "order_id"), "hub_order_id").select(
        "hub_order_id", "order_id", "customers")
