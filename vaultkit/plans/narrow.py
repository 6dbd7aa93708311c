"""Jobs of the narrow retail model: stage, validate, key, number and load.

The narrow feed has no ids, so every accepted row is numbered once in a
total order and keyed once; all ten tables derive from that single keyed
frame.  Each public function taking ``(spark, folder)`` reads the feed from
``folder`` and returns a DataFrame; load time and record source are
parameters so results are reproducible.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.functions.keys import composite_hash_key
from vaultkit.functions.measures import typed_measures
from vaultkit.functions.validation import accepted, rejected, with_reasons
from vaultkit.operators import vault as V
from vaultkit.operators.rownum import assign_row_ids
from vaultkit.retail import NARROW_COLUMNS, NARROW_MODEL, NARROW_RULES, key_narrow, narrow_line_columns
from vaultkit.sources.feeds import read_narrow, read_narrow_csv
from vaultkit.sources.store import CATALOG, VaultStore, fresh_store

# Default load time and record source of a narrow load.
DEFAULT_LOAD_TIME = "2025-02-01 00:00:00"
RELOAD_TIME = "2025-03-01 00:00:00"
DEFAULT_SOURCE = "retail_staging"

# Name of the batch that a store is first loaded with, and the ledger job that keeps each batch's first line number.
FIRST_BATCH = "first"
LINE_NUMBERS = "narrow_line_numbers"

QUARANTINE = "quarantine"
KEYED_STAGING = "keyed_staging"


# -- staging and validation ----------------------------------------------------
def checked_rows(raw: DataFrame) -> DataFrame:
    return with_reasons(raw, NARROW_RULES)


def stage_narrow(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feed in a staging table with its declared schema; values untouched."""
    store = fresh_store(spark, "stage-narrow")
    staged = read_narrow(spark, folder)
    store.create("staging", staged.schema)
    store.append("staging", staged)
    return store.read("staging")


def validate_narrow(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed rows (repeats kept) with all their reason codes.

    Rejected rows are written to a quarantine table and accepted rows, as they
    came, to the accepted staging table, both in one pass over the checked
    feed; the quarantine is returned.
    """
    store = fresh_store(spark, "validate-narrow")
    checked = checked_rows(read_narrow(spark, folder)).checkpoint(eager=True)
    store.append_all({QUARANTINE: rejected(checked), "accepted": accepted(checked)})
    return store.read(QUARANTINE)


def accepted_narrow(raw: DataFrame) -> DataFrame:
    return accepted(checked_rows(raw))


def line_order() -> list:
    """Total order of staged lines: the 13 staging columns, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in NARROW_COLUMNS]


def number_lines(accepted_rows: DataFrame) -> DataFrame:
    return assign_row_ids(accepted_rows, line_order())


def row_id_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines numbered 1..N in the order of their 13 staging columns."""
    numbered = number_lines(accepted_narrow(read_narrow(spark, folder)))
    return numbered.select(*NARROW_COLUMNS, "row_id")


def key_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with its business keys, hash keys, link key and hash diffs."""
    keyed = key_narrow(read_narrow(spark, folder))
    return keyed.drop("zip_value")


def key_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` staged rows with the smallest customer hash keys (a top-n report)."""
    keyed = key_narrow(read_narrow(spark, folder))
    return keyed.select("bk_customer", "hub_customer_id").orderBy("hub_customer_id", "bk_customer").limit(n)


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, rounded measures of every accepted line by row id."""
    lines = number_lines(accepted_narrow(read_narrow(spark, folder)))
    return lines.select("row_id", *typed_measures())


# -- keyed frames -----------------------------------------------------------------
def keyed_rows(raw: DataFrame, load_time: str, source: str) -> DataFrame:
    """Accepted rows with keys and the batch stamp (no line numbers)."""
    return V.with_batch(key_narrow(accepted_narrow(raw)), F.lit(load_time), F.lit(source))


def keyed_lines(raw: DataFrame, load_time: str, source: str, after: int = 0) -> DataFrame:
    """Accepted rows numbered once from ``after`` + 1 and keyed once, ready for all ten tables."""
    numbered = number_lines(accepted_narrow(raw)).withColumn("row_id", F.col("row_id") + F.lit(after).cast("bigint"))
    return V.with_batch(narrow_line_columns(key_narrow(numbered)), F.lit(load_time), F.lit(source))


def table_from_keyed(keyed: DataFrame, name: str) -> DataFrame:
    spec = NARROW_MODEL.spec(name)
    if name.startswith("hub_"):
        return V.hub_rows(keyed, spec)
    if name.startswith("link_"):
        return V.link_rows(keyed, spec)
    per_line = name == "sat_order_product"
    return V.satellite_rows(keyed, spec, history=False, one_row_per_batch=per_line)


class NarrowTables(Mapping):
    """The ten narrow tables as lazy frames.

    Tables that need line numbers share one numbered, keyed frame, built on
    first use; the others derive from the keyed rows without numbering.
    """

    LINE_TABLES = ("link_order_product", "sat_order_product")

    def __init__(self, raw: DataFrame, load_time: str, source: str):
        self._raw, self._load_time, self._source = raw, load_time, source
        self._rows: DataFrame | None = None
        self._lines: DataFrame | None = None
        self._names = NARROW_MODEL.table_names()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name in self.LINE_TABLES:
            if self._lines is None:
                self._lines = keyed_lines(self._raw, self._load_time, self._source)
            return table_from_keyed(self._lines, name)
        if self._rows is None:
            self._rows = keyed_rows(self._raw, self._load_time, self._source)
        return table_from_keyed(self._rows, name)

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def line_measures(self) -> DataFrame:
        """One row per accepted line with its order key, product key and typed measures.

        The line link and line satellite hold exactly these rows, one per
        line; reports that never show a line number read them from here and
        skip numbering the lines.
        """
        if self._rows is None:
            self._rows = keyed_rows(self._raw, self._load_time, self._source)
        return self._rows.select("hub_order_id", "hub_product_id", *typed_measures())


def narrow_tables(raw: DataFrame, load_time: str = DEFAULT_LOAD_TIME,
                  source: str = DEFAULT_SOURCE) -> NarrowTables:
    """The ten narrow tables of one batch as lazy frames."""
    return NarrowTables(raw, load_time, source)


def _one_table(spark, folder, name, load_time, source, needs_lines=False) -> DataFrame:
    raw = read_narrow(spark, folder)
    keyed = keyed_lines(raw, load_time, source) if needs_lines else keyed_rows(raw, load_time, source)
    return table_from_keyed(keyed, name)


def hub_customer(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME,
                 source: str = DEFAULT_SOURCE) -> DataFrame:
    return _one_table(spark, folder, "hub_customer", load_time, source)


def hub_product(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME,
                source: str = DEFAULT_SOURCE) -> DataFrame:
    return _one_table(spark, folder, "hub_product", load_time, source)


def hub_order(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME,
              source: str = DEFAULT_SOURCE) -> DataFrame:
    return _one_table(spark, folder, "hub_order", load_time, source)


def link_order_customer(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME,
                        source: str = DEFAULT_SOURCE) -> DataFrame:
    return _one_table(spark, folder, "link_order_customer", load_time, source)


def link_order_product(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME,
                       source: str = DEFAULT_SOURCE) -> DataFrame:
    return _one_table(spark, folder, "link_order_product", load_time, source, needs_lines=True)


def sat_customer(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME,
                 source: str = DEFAULT_SOURCE) -> DataFrame:
    return _one_table(spark, folder, "sat_customer", load_time, source)


def sat_customer_location(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME,
                          source: str = DEFAULT_SOURCE) -> DataFrame:
    return _one_table(spark, folder, "sat_customer_location", load_time, source)


def sat_product(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME,
                source: str = DEFAULT_SOURCE) -> DataFrame:
    return _one_table(spark, folder, "sat_product", load_time, source)


def sat_order(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME,
              source: str = DEFAULT_SOURCE) -> DataFrame:
    return _one_table(spark, folder, "sat_order", load_time, source)


def sat_order_product(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME,
                      source: str = DEFAULT_SOURCE) -> DataFrame:
    return _one_table(spark, folder, "sat_order_product", load_time, source, needs_lines=True)


# -- the whole load ---------------------------------------------------------------
def lines_before(store: VaultStore, batch: str) -> int:
    """The line number after which the lines of ``batch`` are numbered.

    A new batch continues after the last stored line. Its start is recorded
    before any of its rows, so loading the batch again numbers its lines alike;
    an interrupted load must be repeated before the next batch.
    """
    known = store.ledger(LINE_NUMBERS).where(F.col("batch") == batch).agg(F.min(F.col("step").cast("bigint"))).first()[0]
    if known is None:
        known = store.read("link_order_product").agg(F.max("row_id")).first()[0] or 0
        store.record(LINE_NUMBERS, batch, str(known))
    return known


def load_narrow(spark: SparkSession, raw: DataFrame, store: VaultStore, load_time: str = DEFAULT_LOAD_TIME,
                source: str = DEFAULT_SOURCE, batch: str = FIRST_BATCH) -> DataFrame:
    """Load the first narrow batch into ``store``: quarantine, then hubs, links, satellites.

    Rows are validated once; rejected rows go to quarantine with their
    reasons.  Accepted rows are numbered and keyed once and written as the
    keyed staging table, from which the ten tables are derived (so the feed
    is not re-read or re-hashed per table).  Returns ``table_name, rows``.
    """
    store.record(LINE_NUMBERS, batch, "0")
    checked = checked_rows(raw)
    quarantine = rejected(checked)
    keyed = V.with_batch(narrow_line_columns(key_narrow(number_lines(accepted(checked)))),
                         F.lit(load_time), F.lit(source))
    first = store.new_tables({QUARANTINE: quarantine.schema, KEYED_STAGING: keyed.schema})
    store.append_all({CATALOG: store.catalog_rows(first), QUARANTINE: quarantine, KEYED_STAGING: keyed})
    staged = store.read(KEYED_STAGING)
    tables = {name: table_from_keyed(staged, name) for name in NARROW_MODEL.table_names()}
    catalog = store.catalog_rows(store.new_tables({name: t.schema for name, t in tables.items()}))
    layers = ([h.name for h in NARROW_MODEL.hubs], [lk.name for lk in NARROW_MODEL.links],
              [s.name for s in NARROW_MODEL.satellites])
    for i, layer in enumerate(layers):  # hubs, then links, then satellites; a layer loads concurrently
        frames = {name: tables[name] for name in layer}
        store.append_all({CATALOG: catalog, **frames} if i == 0 else frames)
    return store.counts([QUARANTINE, *NARROW_MODEL.table_names()])


def vault_load_narrow(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME,
                      source: str = DEFAULT_SOURCE) -> DataFrame:
    """Load the whole narrow feed as one batch into a fresh store."""
    store = fresh_store(spark, "narrow-vault")
    return load_narrow(spark, read_narrow(spark, folder), store, load_time, source)


def load_csv_export(spark: SparkSession, path: str, store: VaultStore, load_time: str = DEFAULT_LOAD_TIME,
                    source: str = DEFAULT_SOURCE) -> DataFrame:
    """Stage a CSV export of the narrow feed and load it as the first batch; returns the staged rows.

    An export that lacks a column is refused before anything is written.
    """
    export = read_narrow_csv(spark, path, extract_ts=load_time)
    store.create("staging", export.schema)
    store.append("staging", export)
    staged = store.read("staging")
    load_narrow(spark, staged, store, load_time, source)
    return staged.select(*NARROW_COLUMNS)


def reload_narrow(spark: SparkSession, raw: DataFrame, store: VaultStore, load_time: str,
                  source: str = DEFAULT_SOURCE, batch: str = FIRST_BATCH) -> DataFrame:
    """Load a narrow batch incrementally into an existing store.

    ``batch`` names the rows: a new name adds its lines after the stored ones,
    a known name loads the same batch again.  Hubs and links gain only unseen
    keys; satellites gain only rows whose hash diff differs from the key's
    latest stored version.  A repeated batch is numbered in the same total
    order, so unchanged lines keep their link keys.  Returns ``table_name,
    rows_added``.
    """
    keyed = keyed_lines(raw, load_time, source, lines_before(store, batch)).checkpoint(eager=True)
    layers = ([h.name for h in NARROW_MODEL.hubs], [lk.name for lk in NARROW_MODEL.links],
              [s.name for s in NARROW_MODEL.satellites])
    for layer in layers:  # hubs, then links, then satellites; a layer loads concurrently
        frames = {}
        for name in layer:
            spec = NARROW_MODEL.spec(name)
            stored = store.read(name)
            if name.startswith("sat_"):
                per_line = name == "sat_order_product"
                winners = V.single_row_batches(keyed, spec) if per_line else V.batch_winners(keyed, spec)
                delta = V.satellite_shape(V.changed_versions(winners, stored, spec.key), spec, with_end=False)
            else:
                delta = table_from_keyed(keyed, name).join(stored.select(spec.key), spec.key, "left_anti")
            frames[name] = delta.select(*stored.columns)
        store.append_all(frames)
    return store.counts(NARROW_MODEL.table_names(), load_date=load_time).withColumnRenamed("rows", "rows_added")


def vault_reload_unchanged(spark: SparkSession, folder: str, first_load: str = DEFAULT_LOAD_TIME,
                           second_load: str = RELOAD_TIME, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Load the feed at ``first_load`` and again at ``second_load``; report rows the reload added."""
    store = fresh_store(spark, "narrow-reload")
    raw = read_narrow(spark, folder)
    load_narrow(spark, raw, store, first_load, source)
    return reload_narrow(spark, raw, store, second_load, source)

