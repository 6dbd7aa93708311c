"""Row numbering, versioning and incremental loads checked against brute force."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from vaultkit.model import Satellite
from vaultkit.operators import vault as V
from vaultkit.operators.rownum import assign_row_ids
from vaultkit.plans import crm, narrow, views, wide
from vaultkit.sources.feeds import read_customer_updates, read_narrow, read_order_lines
from vaultkit.sources.store import VaultStore, work_root


def test_row_ids_are_gapless_and_follow_the_total_order(spark, data_dir):
    raw = read_narrow(spark, os.path.join(data_dir, "odd"))
    accepted = narrow.accepted_narrow(raw)
    numbered = narrow.number_lines(accepted.repartition(5)).toPandas()
    n = len(numbered)
    assert sorted(numbered["row_id"]) == list(range(1, n + 1))
    # Brute force: sort the accepted rows in Python with the same rule, NULLs last.
    cols = narrow.NARROW_COLUMNS
    expected = accepted.toPandas()[cols]
    key = [(expected[c].isna(), expected[c].map(lambda v: v.encode() if isinstance(v, str) else v)) for c in cols]
    frame = pd.DataFrame({f"k{i}_{j}": part for i, pair in enumerate(key) for j, part in enumerate(pair)})
    order = frame.sort_values(list(frame.columns), kind="stable").index
    want = expected.loc[order].astype(str).values.tolist()
    got = numbered.sort_values("row_id")[cols].astype(str).values.tolist()
    assert got == want


def test_row_ids_do_not_depend_on_input_partitioning(spark):
    rows = [(i % 7, f"t{i % 3}") for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string")
    first = assign_row_ids(df.repartition(3), [F.col("a"), F.col("b")]).select("a", "b", "row_id")
    second = assign_row_ids(df.repartition(11).orderBy(F.rand(7)), [F.col("a"), F.col("b")]).select(
        "a", "b", "row_id")
    assert rows_of_spark(first) == rows_of_spark(second)


def test_versions_follow_a_b_a_and_ignore_case_changes(spark):
    sat = Satellite("sat_t", "hub_t", "k", "hd", (("v", "v"),))
    t = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    # Values per batch for one key: A, a (case only), B, B, A; and a tie at t6 won by the smaller hash.
    rows = [("k1", t[0], "A"), ("k1", t[1], "a"), ("k1", t[2], "B"), ("k1", t[3], "B"), ("k1", t[4], "A"),
            ("k1", t[5], "B"), ("k1", t[5], "C"), ("k2", t[2], "X"), ("k2", t[2], "X"), ("k2", t[2], "Y")]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v string")
    keyed = V.with_batch(df.withColumn("hd", V.composite_hash_key("v")), "ts", F.lit("src"))
    got = V.satellite_rows(keyed, sat, history=True).orderBy("k", "load_date").collect()
    import hashlib

    b_hash, c_hash = hashlib.md5(b"B").hexdigest(), hashlib.md5(b"C").hexdigest()
    last = "B" if b_hash < c_hash else "C"
    assert [(r.k, r.load_date, r.v) for r in got] == [
        ("k1", t[0], "A"), ("k1", t[2], "B"), ("k1", t[4], "A")] + (
        [("k1", t[5], last)]) + [("k2", t[2], "X")]
    ends = [r.load_end_date for r in got if r.k == "k1"]
    assert ends == [t[2], t[4], t[5], None]


def test_unchanged_reload_adds_nothing(spark, data_dir):
    out = narrow.vault_reload_unchanged(spark, os.path.join(data_dir, "odd"))
    assert {r.table_name: r.rows_added for r in out.collect()} == {n: 0 for n in narrow.NARROW_MODEL.table_names()}


def test_second_narrow_batch_keeps_every_line(spark, data_dir):
    raw = read_narrow(spark, os.path.join(data_dir, "odd"))
    times = sorted(r[0] for r in raw.select("extract_ts").distinct().collect() if r[0])
    late = F.coalesce(F.col("extract_ts") > F.lit(times[len(times) // 2 - 1]), F.lit(False))
    store = VaultStore(spark, work_root(spark, "test-batches"), fresh=True)
    narrow.load_narrow(spark, raw.where(~late), store, batch="early")
    added = narrow.reload_narrow(spark, raw.where(late), store, "2025-03-01 00:00:00", batch="late")
    assert {r.table_name: r.rows_added for r in added.collect()}["sat_order_product"] > 0
    accepted = narrow.accepted_narrow(raw)
    assert store.read("link_order_product").count() == store.read("sat_order_product").count() == accepted.count()
    again = narrow.reload_narrow(spark, raw.where(late), store, "2025-03-02 00:00:00", batch="late")
    assert all(r.rows_added == 0 for r in again.collect())
    details = views.order_details(views.stored_tables(store))
    assert all(r.matches for r in views.reconcile(accepted, details).collect())
    found = {r.measure: r.matches for r in views.reconcile(accepted, details.where("row_id <> 1")).collect()}
    assert not found["lines"]


def test_late_change_rows_give_the_history_of_a_rebuild(spark, data_dir):
    feed = read_customer_updates(spark, os.path.join(data_dir, "odd"))
    store = VaultStore(spark, work_root(spark, "test-late-changes"), fresh=True)
    half = F.pmod(F.xxhash64("customer_id", "changed_at"), F.lit(2))
    for part in (0, 1, 1):  # the last load is repeated
        got = crm.load_change_feed(store, feed.where(half == part), crm.customer_versions,
                                   "hub_customer", "hub_customer_id", "customer_id", "customer_changes")
    want = crm.customer_versions(feed)
    assert rows_of_spark(got) == rows_of_spark(want)
    hub = store.read("hub_customer").select("hub_customer_id")
    assert rows_of_spark(hub) == rows_of_spark(want.select("hub_customer_id").distinct())


def test_history_intervals_never_overlap_with_one_open_version(spark, data_dir):
    versions = crm.crm_customer_load(spark, os.path.join(data_dir, "odd")).toPandas()
    for _, g in versions.groupby("hub_customer_id"):
        g = g.sort_values("load_date")
        assert g["load_end_date"].isna().sum() == 1
        assert list(g["load_end_date"].iloc[:-1]) == list(g["load_date"].iloc[1:])


def test_scd2_end_dates_match_the_loader(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    derived = crm.sat_scd2(spark, folder)
    loaded = crm.crm_customer_load(spark, folder).select("hub_customer_id", "load_date", "load_end_date",
                                                         "hash_diff")
    assert rows_of_spark(derived) == rows_of_spark(loaded)


def test_narrow_load_ignores_input_order_and_partitioning(spark, data_dir):
    raw = read_narrow(spark, os.path.join(data_dir, "odd"))
    first = VaultStore(spark, work_root(spark, "test-order-a"), fresh=True)
    second = VaultStore(spark, work_root(spark, "test-order-b"), fresh=True)
    narrow.load_narrow(spark, raw, first)
    narrow.load_narrow(spark, raw.orderBy(F.rand(3)).repartition(7), second)
    for name in narrow.NARROW_MODEL.table_names():
        assert rows_of_spark(first.read(name)) == rows_of_spark(second.read(name)), name


def test_approximate_reports_stay_within_their_error_bounds(spark, data_dir):
    """Distinct-order estimates within 5 %, quantiles within 1 % of n by rank, against exact answers."""
    import math

    folder = os.path.join(data_dir, "sf0.01")
    lines = wide.latest_lines(read_order_lines(spark, folder)).where(F.col("category").isNotNull())
    exact = {r.category: (r.orders, r.n) for r in lines.groupBy("category").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("n")).collect()}
    for r in wide.approx_distinct_orders_by_category(spark, folder).collect():
        orders, n = exact[r.category]
        assert r.lines == n
        assert abs(r.approx_orders - orders) <= 0.05 * orders
    sales = lines.where(F.col("sales").isNotNull()).select("category", "sales").toPandas()
    for r in wide.approx_sales_quantiles(spark, folder).collect():
        values = sorted(sales[sales.category == r.category]["sales"])
        n = len(values)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = sum(v < got for v in values) + 1
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.category, q)
