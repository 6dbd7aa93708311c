"""What loads store and exchange must stay close to the size of the feed."""

import os
import re

from pyspark.sql import functions as F

from vaultkit.operators import single
from vaultkit.plans import  wide
from vaultkit.sources.feeds import read_order_lines
from vaultkit.sources.store import fresh_store


def exchanges(frame):
    return re.findall(r"Exchange hashpartitioning\((\w+)#", frame._jdf.queryExecution().executedPlan().toString())


def test_tables_about_lines_take_one_exchange(spark, data_dir):
    tables = wide.WideTables.of_lines(read_order_lines(spark, os.path.join(data_dir, "sf0.001")))
    for name in (wide.LINES, wide.LINE_MEASURES):
        assert exchanges(tables[name]) == ["row_id"], name


def test_sales_by_region_segment_does_not_exchange_lines_by_their_link_key(spark, data_dir):
    assert "link_order_product_id" not in exchanges(wide.sales_by_region_segment(spark, os.path.join(data_dir, "sf0.001")))


def test_whole_rows_are_placed_by_order(spark, data_dir):
    raw = read_order_lines(spark, os.path.join(data_dir, "sf0.001"))
    assert exchanges(wide.distinct_by_order(raw)) == ["order_id"]
    assert wide.distinct_by_order(raw.unionAll(raw)).count() == raw.distinct().count()


def test_line_corrections_report_does_not_exchange_lines_by_their_link_key(spark, data_dir):
    assert "link_order_product_id" not in exchanges(wide.line_corrections_report(spark, os.path.join(data_dir, "sf0.001")))


def test_only_lines_on_several_rows_are_exchanged(spark, data_dir):
    feed = read_order_lines(spark, os.path.join(data_dir, "sf0.001"))
    raw = feed.unionAll(feed.limit(50))
    marked = wide.marked_lines(raw)
    assert sorted(marked.drop(single.SINGLE).collect(), key=str) == sorted(wide.accepted_lines(raw).collect(), key=str)
    several = {r[0] for r in raw.groupBy("row_id").count().where("count > 1").collect()}
    rows = marked.select("row_id", single.SINGLE).collect()
    assert several and all(r[single.SINGLE] == (r["row_id"] not in several) for r in rows)
    alone = wide.WideTables.of_lines(marked.where(single.SINGLE))
    assert alone[wide.LINE_MEASURES].count() == alone[wide.LINES].count() == sum(r[single.SINGLE] for r in rows)


def test_loads_are_the_same_if_too_many_lines_have_several_rows(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    usual = sorted(map(tuple, wide.vault_load_wide(spark, folder).collect()))
    monkeypatch.setattr(single, "MOST_LISTED", 0)
    assert sorted(map(tuple, wide.vault_load_wide(spark, folder).collect())) == usual


def test_rows_without_key_never_count_as_single(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    marked = single.with_single(rows, "k").groupBy("k").agg(F.bool_or(single.SINGLE)).collect()
    assert dict(map(tuple, marked)) == {"a": False, "b": True, None: False}


def test_satellites_of_hubs_are_exchanged_without_hashes(spark, data_dir):
    tables = wide.WideTables.of_lines(read_order_lines(spark, os.path.join(data_dir, "sf0.001")))
    assert exchanges(tables["sat_product_wide"]) == ["_key", "product_id"]


def test_end_dates_are_the_same_if_single_versions_are_kept_apart(spark, data_dir):
    store = fresh_store(spark, "test-apart")
    wide.load_wide(spark, read_order_lines(spark, os.path.join(data_dir, "sf0.001")), store)
    for name in ("sat_customer_location_wide", "sat_order_product_wide"):
        usual, apart = wide.read_vault_table(store, name), wide.read_vault_table(store, name, apart=True)
        assert usual.where("load_end_date is not null").count()
        assert sorted(apart.collect(), key=str) == sorted(usual.collect(), key=str)


def test_hub_satellites_are_not_exchanged_per_extract(spark, data_dir, monkeypatch):
    raw = read_order_lines(spark, os.path.join(data_dir, "sf0.001"))
    lines = wide.accepted_lines(raw)
    usual = wide.wide_tables(spark, os.path.join(data_dir, "sf0.001"))
    for listed in (wide.LISTED_LINES, 7):
        monkeypatch.setattr(wide, "LISTED_LINES", listed)
        tables = wide.WideTables.of_lines(lines)
        for name in ("sat_customer_wide", "sat_customer_location_wide", "sat_product_wide", "sat_order_wide"):
            plan = tables[name]._jdf.queryExecution().executedPlan().toString()
            assert not re.search(r"Exchange hashpartitioning\([^)]*(extract_ts|_load_date)", plan), name
            assert sorted(tables[name].collect(), key=str) == sorted(usual[name].collect(), key=str), name


def test_hubs_and_their_link_are_exchanged_without_hashes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tables, usual = wide.WideTables.of_lines(wide.accepted_lines(read_order_lines(spark, folder))), wide.wide_tables(spark, folder)
    for name in ("hub_customer_wide", "hub_product_wide", "hub_order_wide", "link_order_customer_wide"):
        plan = tables[name]._jdf.queryExecution().executedPlan().toString()
        assert "md5" not in plan[plan.index("Exchange hashpartitioning"):], name
        assert sorted(tables[name].collect(), key=str) == sorted(usual[name].collect(), key=str), name
