"""Plan shape: no Python row functions, no all-pairs joins, filters and column pruning reach the scan."""

import os
import re

import pytest

from vaultkit.plans import audits, crm, narrow, views, wide

LAZY_JOBS = {
    "sales_by_category": views.sales_by_category,
    "category_order_counts": views.category_order_counts,
    "v_current_customers": views.v_current_customers,
    "v_current_orders": views.v_current_orders,
    "hub_customer": narrow.hub_customer,
    "sat_customer_location": narrow.sat_customer_location,
    "validate_wide": wide.validate_wide,
    "latest_order_lines": wide.latest_order_lines,
    "monthly_sales_by_category": wide.monthly_sales_by_category,
    "top_customers_by_sales": wide.top_customers_by_sales,
    "hub_customer_wide": wide.hub_customer_wide,
    "link_order_product_wide": wide.link_order_product_wide,
    "sat_customer_location_wide": wide.sat_customer_location_wide,
    "sat_order_product_wide": wide.sat_order_product_wide,
    "late_rows_report": audits.late_rows_report,
    "audit_unique_key": audits.audit_unique_key,
    "audit_hash_collisions": audits.audit_hash_collisions,
    "crm_customer_load_versions": lambda spark, folder: crm.customer_versions(
        crm.read_customer_updates(spark, folder)),
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_plan_stays_in_the_jvm_and_never_pairs_all_rows(spark, data_dir, name):
    plan = _plan(LAZY_JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


@pytest.mark.parametrize(
    "audit, feeds",
    [(audits.audit_primary_key, 1), (audits.audit_hash_collisions, 1), (audits.audit_unique_key, 1), (audits.audit_sat_conflicts, 2)],
)
def test_key_audits_scan_each_feed_once(spark, data_dir, audit, feeds):
    plan = audit(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == feeds


def test_column_audit_does_not_exchange_attributes_per_extract(spark, data_dir):
    plan = _plan(audits.audit_columns(spark, os.path.join(data_dir, "sf0.001")))
    assert not re.search(r"Exchange hashpartitioning\([^\n]*(extract_ts|_load_date)#", plan)


def test_column_audit_builds_tables_for_keys_at_fault_only(spark, data_dir):
    plan = audits.audit_columns(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == len(wide.WIDE_MODEL.table_names())


def test_satellite_conflicts_are_counted_without_texts(spark, data_dir):
    exchanged = re.findall(r"Exchange hashpartitioning\([^\n]*", audits.audit_sat_conflicts(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString())
    assert exchanged and not [e for e in exchanged if "table_name" in e]


def test_column_pruning_reaches_the_scan(spark, data_dir):
    plan = _plan(audits.late_rows_report(spark, os.path.join(data_dir, "sf0.001")))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<row_id:bigint,extract_ts:timestamp_ntz,received_at:timestamp_ntz>"}


def test_as_of_filter_is_pushed_to_the_scan(spark, data_dir):
    from pyspark.sql import functions as F

    df = wide.read_order_lines(spark, os.path.join(data_dir, "sf0.001")).where(
        F.col("extract_ts") == F.lit("2024-03-01 02:00:00").cast("timestamp_ntz"))
    assert "PushedFilters: [IsNotNull(extract_ts), EqualTo(extract_ts" in _plan(df)
