"""The narrow feed loaded extract by extract into one vault.

Lines have no identity, so every accepted row is a new line, and what tells a
repeated load from a new one is the list of loaded extracts. That list is a table
of the vault and changes in the same release as the lines: an extract is either in
it, with all its rows, or can simply be loaded again.

All waiting extracts are loaded in one pass. Versions are found per key over their
load times, with the last stored version put before them, which gives the same
rows as one load after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.functions.validation import accepted, rejected
from vaultkit.model import HASH_DIFF, LOAD_DATE, LOAD_END_DATE, RECORD_SOURCE, Hub, Satellite
from vaultkit.operators import vault as V
from vaultkit.operators.history import derive_end_dates
from vaultkit.operators.rownum import assign_row_ids
from vaultkit.plans import narrow as N
from vaultkit.retail import NARROW_MODEL, key_narrow, narrow_line_columns
from vaultkit.sources.feeds import read_narrow
from vaultkit.sources.releases import Patch, Releases
from vaultkit.sources.store import work_root

BATCHES = "loaded_batches"
LINE_TABLES = ("link_order_product", "sat_order_product")


def new_versions(keyed: DataFrame, sat: Satellite, stored: DataFrame | None) -> DataFrame:
    """Versions that the keyed batches add to a satellite, still without end dates."""
    rows = V.satellite_shape(V.batch_winners(keyed, sat), sat, with_end=False).withColumn("_new", F.lit(True))
    if stored is not None:
        open_ = stored.where(F.col(LOAD_END_DATE).isNull()).join(rows.select(sat.key).distinct(), sat.key, "left_semi")
        rows = rows.unionByName(open_.withColumn("_new", F.lit(False)))
    before = F.lag(HASH_DIFF).over(Window.partitionBy(sat.key).orderBy(LOAD_DATE))
    started = rows.withColumn("_before", before).where("_new AND (_before IS NULL OR _before <> hash_diff)")
    return started.drop("_new", "_before")


def first_keys(keyed: DataFrame, hub: Hub) -> DataFrame:
    """One row per hub key, as the first batch that has it spells it (the smallest spelling there)."""
    first = F.min(F.struct(V.BATCH, hub.source, V.SOURCE)).alias("_first")
    return keyed.groupBy(hub.key).agg(first).select(
        hub.key, F.col(f"_first.{hub.source}").alias(hub.business_key), F.col(f"_first.{V.BATCH}").alias(LOAD_DATE),
        F.col(f"_first.{V.SOURCE}").alias(RECORD_SOURCE))


def load_batches(vault: Releases, raw: DataFrame, source: str = N.DEFAULT_SOURCE) -> DataFrame:
    """Load the extracts of ``raw`` that the vault lacks; returns the rows each one added per table.

    An extract's time is its load date. Extracts must come in ascending order from
    one call to the next; within a call any number may wait.
    """
    spark, first = vault.spark, not vault.records()
    stored = {} if first else vault.tables()
    waiting = raw if first else raw.join(stored[BATCHES], "extract_ts", "left_anti")
    newest = None if first else stored[BATCHES].agg(F.max("extract_ts")).first()[0]
    if newest is not None and not waiting.where(F.col("extract_ts") < F.lit(newest)).isEmpty():
        raise ValueError(f"an extract older than {newest} was never loaded and would change stored history")
    checked = N.checked_rows(waiting)
    after = 0 if first else stored[LINE_TABLES[0]].agg(F.max("row_id")).first()[0] or 0
    numbered = assign_row_ids(accepted(checked), [F.col("extract_ts"), *N.line_order()])
    lines = narrow_line_columns(key_narrow(numbered.withColumn("row_id", F.col("row_id") + F.lit(after).cast("long"))))
    keyed = vault.rows_of(vault.write("incoming_lines", V.with_batch(lines, "extract_ts", F.lit(source))))

    added = {N.QUARANTINE: rejected(checked), BATCHES: waiting.select("extract_ts").distinct()}
    for name in NARROW_MODEL.table_names():
        spec = NARROW_MODEL.spec(name)
        if isinstance(spec, Satellite) and name not in LINE_TABLES:
            added[name] = new_versions(keyed, spec, stored.get(name))
            continue
        added[name] = first_keys(keyed, spec) if isinstance(spec, Hub) else N.table_from_keyed(keyed, name)
        if not first and name not in LINE_TABLES:
            added[name] = added[name].join(stored[name].select(spec.key), spec.key, "left_anti")
    written = {name: vault.write(name, rows) for name, rows in added.items()}
    new = {name: vault.rows_of(files) for name, files in written.items()}
    vault.publish({name: _change(name, new[name], stored.get(name)) or written[name] for name in new}, "narrow batches")

    counts = None
    for name, rows in new.items():
        if name != BATCHES:
            at = F.col(LOAD_DATE if LOAD_DATE in rows.columns else "extract_ts").alias(LOAD_DATE)
            count = rows.groupBy(at).agg(F.count(F.lit(1)).alias("rows_added")).select(LOAD_DATE, F.lit(name).alias("table_name"), "rows_added")
            counts = count if counts is None else counts.unionByName(count)
    return counts


def _change(name: str, rows: DataFrame, stored: DataFrame | None) -> DataFrame | Patch | None:
    """What has to be released for the new rows of a table; nothing but their files for a first load."""
    if name in (N.QUARANTINE, BATCHES, *LINE_TABLES) or LOAD_END_DATE not in rows.columns:
        key = "extract_ts" if name in (N.QUARANTINE, BATCHES) else NARROW_MODEL.spec(name).key
        return None if stored is None else Patch(rows, rows.select(key).limit(0))  # nothing stored is replaced
    key = NARROW_MODEL.spec(name).key
    if stored is None:
        return derive_end_dates(rows, key).select(rows.columns)
    # The version before a new one ends now, so the whole history of the key is written again.
    touched = rows.select(key).distinct()
    history = stored.join(touched, key, "left_semi").select(rows.columns).unionByName(rows)
    return Patch(derive_end_dates(history, key).select(rows.columns), touched)


def vault_load_narrow_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load every extract of the narrow feed into a new vault and count what each added per table."""
    return load_batches(Releases(spark, work_root(spark, "narrow-batches")), read_narrow(spark, folder))
