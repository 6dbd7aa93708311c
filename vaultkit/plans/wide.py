"""Jobs of the wide retail model: the order-line feed with full history.

Every nightly extract of the order-line feed is one batch whose load date is
its extract time.  Instead of looping over extracts, the full history is
built in one pass: rows are reduced per key and extract with partial
aggregation, and a window over each key's (few) extracts finds where a new
version starts and when it ends.  That equals applying the extracts one by
one in ascending order, whatever order the rows arrived in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.functions.keys import composite_hash_key, normalise
from vaultkit.functions.measures import typed_measures
from vaultkit.functions.validation import REASONS, accepted, reason_codes, rejected, with_reasons
from vaultkit.model import Hub, Link, Model, Satellite
from vaultkit.operators import vault as V
from vaultkit.operators.history import as_of, current, derive_end_dates
from vaultkit.operators.single import SINGLE, with_single
from vaultkit.retail import WIDE_MODEL, WIDE_RULES, key_wide
from vaultkit.sources.feeds import read_order_lines
from vaultkit.sources.store import CATALOG, VaultStore, fresh_store, stored

QUARANTINE = "quarantine"
STAGED = "staged_lines"
LINE_KEY = ("row_id", "extract_ts")
LINES, LINE_MEASURES = "link_order_product_wide", "sat_order_product_wide"

# Lines with equal attributes are listed together for so many line ids at a time, which bounds a list however many lines a customer has.
LISTED_LINES = 1 << 20

LOAD_JOB = "wide_load"


def batch_text(c: str):
    """Extract time as the text recorded in the ledger."""
    return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def normalise_extract(extract: str) -> str:
    """An extract time given as ISO text, in the ledger's text form."""
    return dt.datetime.fromisoformat(str(extract)).strftime("%Y-%m-%d %H:%M:%S.%f")


# Point in time used by as-of reports when none is given.
DEFAULT_AS_OF = "2024-07-01 00:00:00"


# -- staging and validation ----------------------------------------------------------
def distinct_lines(raw: DataFrame) -> DataFrame:
    """Drop exact repeat rows.

    The feed promises that rows equal in line id and extract time are exact
    copies, so de-duplicating on that pair equals a distinct over all columns
    while hashing two columns instead of twenty-four.
    """
    return raw.dropDuplicates(list(LINE_KEY))


def by_line(raw: DataFrame) -> DataFrame:
    """Place feed rows by line id.

    Every line-level step (the latest state of a line, the line link and the
    line satellite) groups by line id, so one exchange on ``row_id`` serves
    them all; a line has only a few rows, so the placement cannot skew.
    Whatever is computed from these rows (validation, hash keys) is computed
    after the exchange, which so carries only the feed columns in use.
    """
    return raw.repartition("row_id")


def distinct_by_order(raw: DataFrame) -> DataFrame:
    """``distinct_lines`` for frames that keep whole rows.

    Copies share their order number, so placing rows by order brings them
    together, too. It also leaves the lines of an order side by side, and as they
    repeat its customer, address and dates, they take far less room in shuffles
    and files than rows in random order.
    """
    return raw.repartition("order_id").dropDuplicates(["order_id", *LINE_KEY])


def checked_lines(raw: DataFrame) -> DataFrame:
    """Feed rows with their reason codes, before de-duplication.

    Validation is row-local and exact copies get the same codes, so checking
    before de-duplicating lets each caller filter and project first and
    shuffle only the columns it keeps.
    """
    return with_reasons(raw, WIDE_RULES)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Replace the four text measures by their typed values."""
    t = typed_measures()
    return lines.withColumns({"sales": t[0], "quantity": t[1], "discount": t[2], "profit": t[3]})


def stage_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct feed rows with typed measures, written as the staged table."""
    store = fresh_store(spark, "stage-wide")
    staged = typed_lines(distinct_by_order(read_order_lines(spark, folder)))
    store.create("staged", staged.schema)
    store.append("staged", staged)
    return store.read("staged")


def rejected_lines(raw: DataFrame, *more: str) -> DataFrame:
    """Distinct rejected rows: line id, extract time, reason codes and any further columns named."""
    return distinct_lines(rejected(checked_lines(raw)).select(*LINE_KEY, REASONS, *more))


def validate_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rejected rows with all their reason codes, written to a quarantine table and returned."""
    store = fresh_store(spark, "validate-wide")
    store.append(QUARANTINE, rejected_lines(read_order_lines(spark, folder)))
    return store.read(QUARANTINE)


def checked_by_order(raw: DataFrame) -> DataFrame:
    """Distinct feed rows with their reason codes, for loads that store accepted and rejected rows.

    Rows are checked after they were placed by order, so a feed in one file is
    checked by all tasks.
    """
    return checked_lines(distinct_by_order(raw))


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Feed rows that pass validation, exact repeats still in.

    Enough for every result that takes minima, maxima or distinct values,
    where a repeated row changes nothing; it saves a shuffle of the feed.
    """
    return accepted(checked_lines(raw))


def accepted_lines(raw: DataFrame) -> DataFrame:
    """W: the distinct feed rows that pass validation."""
    return distinct_by_order(accepted_rows(raw))


def marked_lines(raw: DataFrame) -> DataFrame:
    """``accepted_lines`` with the mark ``SINGLE``, for loads that store them.

    Most lines come once. They have no repeats to drop and no history, so they
    are stored as they are read, and only the rows of other lines are exchanged.
    """
    marked = with_single(raw, "row_id")
    sound = F.size(reason_codes(WIDE_RULES)) == 0
    # Within one condition, so that each row is validated on one side of the union only.
    single = marked.where(F.when(F.col(SINGLE), sound))
    return single.unionByName(distinct_by_order(marked.where(F.when(~F.col(SINGLE), sound))))


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Accepted feed rows with hash keys, hash diffs, typed measures and their extract as the batch.

    Hashes are several times the size of what they are made from and do not
    compress, so stored lines go without them and get them when they are read.
    """
    return V.with_batch(key_wide(lines), "extract_ts", "record_source")


def keyed_feed(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """W with hash keys, hash diffs, typed measures and its extract as the batch.

    With ``distinct=False`` exact repeats stay in, for hubs and links.
    """
    return keyed_lines(accepted_lines(raw) if distinct else accepted_rows(raw))


# -- the ten tables -----------------------------------------------------------------
def line_versions(keyed: DataFrame, model: Model = WIDE_MODEL, history: bool = True) -> DataFrame:
    """The line satellite with the columns of each version's line link beside it.

    The first extract of a line decides its order, product and link key. It is
    found while the line's extracts are compared, so rows placed by line id need
    no join and no exchange. ``history=False`` takes lines that have one row each.
    """
    link, sat = model.link(LINES), model.satellite(LINE_MEASURES)
    columns = (link.key, *link.parents)
    line = F.struct(*columns)
    if history:
        line = F.first(line).over(Window.partitionBy(sat.key).orderBy(V.BATCH))
    located = replace(sat, attributes=(("_line", "_line"), *sat.attributes))
    versions = V.satellite_rows(keyed.withColumn("_line", line), located, history=history, one_row_per_batch=True)
    return versions.select(*[F.col(f"_line.{c}").alias(c) for c in columns], *[c for c in versions.columns if c != "_line"])


def key_versions(lines: DataFrame, sat: Satellite, model: Model = WIDE_MODEL,
                 keyed: Callable[[DataFrame], DataFrame] = keyed_lines) -> DataFrame:
    """A hub's satellite with full history, from accepted and distinct lines that have no keys yet.

    Attributes seldom change, so lines that agree in them are put together and only
    the extracts of these lines are listed: texts are exchanged once, not once per
    extract. Hashes are made after the lists were placed by key, so no exchange
    carries any. ``keyed`` makes them.
    """
    source = model.hub(sat.parent).source
    columns = list(dict.fromkeys([source, "record_source", *sat.stored_attributes]))
    stretch = F.floor(F.col("row_id") / LISTED_LINES).alias("_stretch")
    lists = lines.groupBy(*columns, stretch).agg(F.collect_list("extract_ts").alias("_extracts"))
    placed = lists.withColumn("_key", normalise(source)).repartition("_key")
    unread = {f.name: F.lit(None).cast(f.dataType) for f in lines.schema if f.name not in columns}
    rows = keyed(placed.withColumns(unread)).drop(V.BATCH).select("*", F.explode("_extracts").alias(V.BATCH)).withColumn(V.ROWS, F.lit(1))
    versions = V.placed_versions(rows, replace(sat, key="_key"))
    return versions.select(F.md5("_key").alias(sat.key), *[c for c in versions.columns if c != "_key"])


def key_hub(lines: DataFrame, hub: Hub) -> DataFrame:
    """A hub from accepted lines that have no keys yet, hashed once per key after the exchange."""
    texts = V.with_batch(lines.withColumn("_key", normalise(hub.source)), "extract_ts", "record_source")
    rows = V.hub_rows(texts, replace(hub, key="_key"))
    return rows.select(F.md5("_key").alias(hub.key), *[c for c in rows.columns if c != "_key"])


def key_link(lines: DataFrame, link: Link, model: Model = WIDE_MODEL) -> DataFrame:
    """A link of hubs from accepted lines that have no keys yet, hashed once per pair after the exchange."""
    sources = {hub.key: hub.source for hub in model.hubs if hub.key in link.parents}
    texts = V.with_batch(lines.withColumns({key: normalise(source) for key, source in sources.items()}), "extract_ts", "record_source")
    pairs = V.first_rows(texts, *link.parents).withColumns({key: F.md5(key) for key in link.parents})
    return V.link_rows(pairs.withColumn(link.key, composite_hash_key(*link.parents)), replace(link, per_row=True))


def table_from_keyed(keyed: DataFrame, name: str, model: Model = WIDE_MODEL) -> DataFrame:
    """One wide table over a keyed feed, with full history."""
    spec = model.spec(name)
    if name.startswith("hub_"):
        return V.hub_rows(keyed, spec)
    if name == LINES:
        return V.line_link_rows(keyed, spec)
    if name.startswith("link_"):
        return V.link_rows(keyed, spec)
    if name == LINE_MEASURES:
        return line_versions(keyed, model).drop(*model.link(LINES).parents, spec.key)
    return V.satellite_rows(keyed, spec, history=True)


class WideTables(Mapping):
    """The ten wide tables of a feed as lazy frames.

    Hubs and links take minima over their rows, so they read the keyed feed
    with exact repeats still in (``keyed_rows``) and skip a de-duplication
    shuffle; satellites count rows and read the de-duplicated feed. The two
    tables about lines read ``placed``, the keyed feed placed by line id, where
    repeats do no harm either, and ``single``, keyed lines that come once, if those
    are kept apart. With ``lines``, distinct feed rows without keys, hubs, their link
    and their satellites are made from them.
    """

    def __init__(self, keyed: DataFrame, model: Model = WIDE_MODEL, keyed_rows: DataFrame | None = None,
                 placed: DataFrame | None = None, single: DataFrame | None = None, lines: DataFrame | None = None):
        self.keyed, self.model, self.single, self.lines = keyed, model, single, lines
        self.keyed_rows = keyed_rows if keyed_rows is not None else keyed
        self.placed = placed if placed is not None else self.keyed_rows
        self._names = model.table_names()

    @classmethod
    def of_lines(cls, lines: DataFrame, model: Model = WIDE_MODEL) -> "WideTables":
        """The tables of accepted, distinct feed rows that have no keys yet, with or without the mark ``SINGLE``."""
        if SINGLE not in lines.columns:
            return cls(keyed_lines(lines), model, placed=keyed_lines(by_line(lines)), lines=lines)
        single, several = lines.where(SINGLE).drop(SINGLE), lines.where(~F.col(SINGLE)).drop(SINGLE)
        lines = lines.drop(SINGLE)
        return cls(keyed_lines(lines), model, placed=keyed_lines(by_line(several)), single=keyed_lines(single), lines=lines)

    def line_versions(self) -> DataFrame:
        versions = line_versions(self.placed, self.model)
        return versions if self.single is None else versions.unionByName(line_versions(self.single, self.model, history=False))

    def _line_links(self) -> DataFrame:
        link = self.model.link(LINES)
        links = V.line_link_rows(self.placed, link)
        return links if self.single is None else links.unionByName(V.link_rows(self.single, replace(link, per_row=True)))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name == LINES:
            return self._line_links()
        if name == LINE_MEASURES:
            return self.line_versions().drop(*self.model.link(LINES).parents, self.model.spec(name).key)
        if self.lines is not None:
            spec = self.model.spec(name)
            if isinstance(spec, Hub):
                return key_hub(self.lines, spec)
            return (key_link if isinstance(spec, Link) else key_versions)(self.lines, spec, self.model)
        return table_from_keyed(self.keyed_rows if name.startswith(("hub_", "link_")) else self.keyed, name, self.model)

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def feed_columns(model: Model, names: list[str]) -> list[str]:
    """Feed columns that the named tables are made from."""
    cols = set()
    for name in names:
        spec = model.spec(name)
        parent = model.spec(spec.parent) if isinstance(spec, Satellite) else spec
        hubs = [parent] if isinstance(parent, Hub) else [h for h in model.hubs if h.key in parent.parents]
        cols |= {hub.source for hub in hubs}
        if isinstance(spec, Satellite):
            cols |= set(spec.stored_attributes)
    return sorted(cols)


def wide_tables(spark: SparkSession, folder: str, materialize: bool = False,
                tables: list[str] | None = None, until: str | None = None, model: Model = WIDE_MODEL) -> WideTables:
    """The wide tables of the feed in ``folder``, or of its extracts up to ``until``.

    ``materialize=True`` stores the accepted, de-duplicated feed once, with
    only the columns the named ``tables`` are made from, for reports that join
    several tables and would otherwise validate and de-duplicate the feed once
    per table.
    """
    raw = read_order_lines(spark, folder)
    if until is not None:
        raw = raw.where(F.col("extract_ts") <= F.lit(until).cast("timestamp_ntz"))
    if materialize:
        cols = {*LINE_KEY, "order_id", "record_source", *feed_columns(model, tables or model.table_names())}
        lines = stored(marked_lines(raw).select(*[c for c in raw.columns if c in cols], SINGLE), "accepted-lines")
        unread = {f.name: F.lit(None).cast(f.dataType) for f in raw.schema if f.name not in cols}
        return WideTables.of_lines(lines.withColumns(unread), model)
    return WideTables(keyed_feed(raw), model, keyed_rows=keyed_feed(raw, distinct=False), placed=keyed_lines(accepted_rows(by_line(raw))))


def _table_query(name: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return wide_tables(spark, folder)[name]

    query.__name__ = name
    query.__doc__ = f"The {name} table built from every extract of the order-line feed."
    return query


hub_customer_wide = _table_query("hub_customer_wide")
hub_product_wide = _table_query("hub_product_wide")
hub_order_wide = _table_query("hub_order_wide")
link_order_customer_wide = _table_query("link_order_customer_wide")
link_order_product_wide = _table_query("link_order_product_wide")
sat_customer_wide = _table_query("sat_customer_wide")
sat_customer_location_wide = _table_query("sat_customer_location_wide")
sat_product_wide = _table_query("sat_product_wide")
sat_order_wide = _table_query("sat_order_wide")
sat_order_product_wide = _table_query("sat_order_product_wide")


# -- stored vault -----------------------------------------------------------------------
def read_vault_table(store: VaultStore, name: str, model: Model = WIDE_MODEL, apart: bool = False) -> DataFrame:
    """A stored table as the model defines it; satellite end dates are derived on read.

    ``apart=True`` first looks for the keys with several versions and exchanges
    those only, which pays off when a whole satellite is read.
    """
    df = store.read(name)
    if name.startswith("sat_"):
        spec = model.spec(name)
        # A satellite versioned by line id is stored under its parent link's key.
        key = spec.key if spec.key in df.columns else model.spec(spec.parent).key
        if apart:
            marked = with_single(df, key)
            open_ended = marked.where(SINGLE).withColumn("load_end_date", F.lit(None).cast("timestamp_ntz"))
            return open_ended.unionByName(derive_end_dates(marked.where(~F.col(SINGLE)), key)).select(df.columns)
        return derive_end_dates(df, key).select(df.columns)
    return df


def _insert_only(df: DataFrame) -> DataFrame:
    """Satellites are stored insert-only: end dates are derived, never stored."""
    if "load_end_date" in df.columns:
        return df.withColumn("load_end_date", F.lit(None).cast("timestamp_ntz"))
    return df


def load_wide(spark: SparkSession, raw: DataFrame, store: VaultStore, model: Model = WIDE_MODEL) -> DataFrame:
    """Build the wide vault from every extract in ``raw`` into an empty ``store``.

    Rejected rows go to quarantine.  Accepted rows are written as the staged
    table; hubs, then links, then satellites derive from it.
    The extracts loaded are recorded in the store's ledger.  Returns
    ``table_name, rows`` with the rows each table holds afterwards.
    """
    quarantine = rejected_lines(raw)
    lines = marked_lines(raw)
    # The mark holds for the extracts of this load only, so it is in the files but not a column of the table.
    first = store.new_tables({QUARANTINE: quarantine.schema, STAGED: lines.drop(SINGLE).schema})
    store.append_all({CATALOG: store.catalog_rows(first), QUARANTINE: quarantine, STAGED: lines})
    staged = store.read(STAGED)
    tables = WideTables.of_lines(spark.read.schema(lines.schema).parquet(store.path(STAGED)), model)
    catalog = store.catalog_rows(store.new_tables({name: t.schema for name, t in tables.items()}))
    layers = [[h.name for h in model.hubs], [lk.name for lk in model.links], [s.name for s in model.satellites]]
    for i, layer in enumerate(layers):  # hubs, then links, then satellites; a layer loads concurrently
        frames = {name: _insert_only(tables[name]) for name in layer}
        store.append_all({CATALOG: catalog, **frames} if i == 0 else frames)
    store.record_batches(LOAD_JOB, staged.select(batch_text("extract_ts").alias("batch")).distinct(), "complete")
    return store.counts([QUARANTINE, *model.table_names()])


def vault_load_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide vault from the whole order-line feed into a fresh store."""
    store = fresh_store(spark, "wide-vault")
    return load_wide(spark, read_order_lines(spark, folder), store)


# -- current-state reports ------------------------------------------------------------
def latest_lines(raw: DataFrame) -> DataFrame:
    """The current state of each line: its accepted row with the greatest extract time.

    Exact repeats need no removal here: copies are identical, so the maximum
    per line is the same, and one aggregation replaces two shuffles.
    """
    typed = typed_lines(accepted_rows(by_line(raw)))
    cols = ["extract_ts", "order_id", "order_date", "ship_date", "customer_id", "product_id", "ship_mode",
            "category", "sales", "quantity", "discount", "profit"]
    last = typed.groupBy("row_id").agg(F.max(F.struct(*cols)).alias("_l"))
    return last.select("row_id", *[F.col(f"_l.{c}").alias(c) for c in cols])


def latest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every order line."""
    return latest_lines(read_order_lines(spark, folder)).select(
        "row_id", "order_id", "customer_id", "product_id", "ship_mode", "sales", "quantity", "discount",
        "profit", "extract_ts")


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly lines, sales and profit per category, by order date, from current line states."""
    lines = latest_lines(read_order_lines(spark, folder))
    return lines.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"))


def top_customers_by_sales(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total sales over current line states (a top-k report)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    lines = latest_lines(read_order_lines(spark, folder))
    totals = (lines.groupBy("customer_id")
              .agg(F.sum("sales").alias("total_sales"), F.count_distinct("order_id").alias("orders"))
              .where(F.col("total_sales").isNotNull()))
    top = totals.orderBy(F.col("total_sales").desc(), F.col("customer_id").asc()).limit(k)
    # The window sees only the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.col("total_sales").desc(), F.col("customer_id").asc()))
    return top.select(rank.alias("rank"), "customer_id", "total_sales", "orders")


def approx_distinct_orders_by_category(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per category, with the exact line count."""
    lines = latest_lines(read_order_lines(spark, folder)).where(F.col("category").isNotNull())
    return lines.groupBy("category").agg(F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
                                         F.count(F.lit(1)).alias("lines"))


def approx_sales_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line sales per category."""
    lines = latest_lines(read_order_lines(spark, folder)).where(
        F.col("category").isNotNull() & F.col("sales").isNotNull())
    q = F.percentile_approx("sales", [0.5, 0.9], accuracy)
    return lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "category", "lines", F.col("_q")[0].cast("decimal(15,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(15,2)").alias("p90"))


def line_corrections_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose measures were corrected in later extracts, with first and latest sales."""
    t = wide_tables(spark, folder)
    per_line = t.line_versions().groupBy("row_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("sales", "load_date").alias("first_sales"),
        F.max_by("sales", "load_date").alias("last_sales"),
    ).where(F.col("versions") >= 2)
    return per_line.select(
        "row_id", "versions", "first_sales", "last_sales",
        (F.col("last_sales") - F.col("first_sales")).alias("sales_change"))


def sales_by_region_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per current customer region and segment, through the order-customer link.

    Region and segment are resolved per order, so that lines are joined by
    order and never by a customer who may hold a large share of them.
    """
    t = wide_tables(spark, folder, materialize=True, tables=[
        "sat_order_product_wide", "link_order_product_wide", "link_order_customer_wide",
        "sat_customer_location_wide", "sat_customer_wide"])
    measures = current(t.line_versions()).select("row_id", "hub_order_id", "sales", "profit")
    customers = t["link_order_customer_wide"].select("hub_order_id", "hub_customer_id")
    region = current(t["sat_customer_location_wide"]).select("hub_customer_id", "region")
    segment = current(t["sat_customer_wide"]).select(
        "hub_customer_id", F.upper(F.trim(F.col("segment"))).alias("segment"))
    orders = (customers.join(region, "hub_customer_id", "left").join(segment, "hub_customer_id", "left")
              .select("hub_order_id", "region", "segment"))
    return measures.join(orders, "hub_order_id").groupBy("region", "segment").agg(
        F.count_distinct("row_id").alias("lines"),
        F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))


def sales_by_category_as_of(spark: SparkSession, folder: str, when: str = DEFAULT_AS_OF) -> DataFrame:
    """Category sales exactly as the vault knew them at ``when``; later extracts are not read."""
    t = wide_tables(spark, folder, materialize=True, until=when,
                    tables=["sat_order_product_wide", "link_order_product_wide", "sat_product_wide"])
    measures = as_of(t["sat_order_product_wide"], when).select(
        "link_order_product_id", "sales", "profit", "quantity")
    lines = t["link_order_product_wide"].select("link_order_product_id", "hub_product_id")
    products = as_of(t["sat_product_wide"], when).select("hub_product_id", "category", "sub_category")
    joined = measures.join(lines, "link_order_product_id").join(products, "hub_product_id", "left")
    return joined.groupBy("category", "sub_category").agg(
        F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"),
        F.sum("quantity").cast("bigint").alias("total_quantity"))


def sat_as_of(spark: SparkSession, folder: str, when: str = DEFAULT_AS_OF) -> DataFrame:
    """Every customer's address as it was at ``when``; later extracts are not read."""
    sat = wide_tables(spark, folder, until=when)["sat_customer_location_wide"]
    return as_of(sat, when).select("hub_customer_id", "load_date", "country", "region", "state", "city",
                                   "postal_code")


def _default_product(t: Mapping[str, DataFrame]) -> str:
    """The product with the most versions (smallest id on ties), for reports given no id."""
    counts = t["sat_product_wide"].groupBy("hub_product_id").agg(F.count(F.lit(1)).alias("n"))
    best = counts.join(t["hub_product_wide"], "hub_product_id").orderBy(
        F.col("n").desc(), F.col("product_id")).select("product_id").first()
    return best[0] if best else ""


def _product_versions(t: Mapping[str, DataFrame], product_id: str) -> DataFrame:
    hub = t["hub_product_wide"].where(F.col("product_id") == F.lit(product_id)).select("hub_product_id",
                                                                                          "product_id")
    return hub.join(t["sat_product_wide"], "hub_product_id")


def product_history(spark: SparkSession, folder: str, product_id: str | None = None) -> DataFrame:
    """Every version of one product by load date; the open version ends 9999-12-31."""
    t = wide_tables(spark, folder, materialize=True, tables=["sat_product_wide", "hub_product_wide"])
    pid = product_id if product_id is not None else _default_product(t)
    v = _product_versions(t, pid)
    return v.select("product_id", "product_name", "category", "sub_category",
                    F.col("load_date").alias("valid_from"),
                    F.coalesce(F.col("load_end_date"),
                               F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")).alias("valid_to")
                    ).orderBy("valid_from")


def product_history_raw(spark: SparkSession, folder: str, product_id: str | None = None) -> DataFrame:
    """Every version of one product with raw validity dates (open end NULL)."""
    t = wide_tables(spark, folder, materialize=True, tables=["sat_product_wide", "hub_product_wide"])
    pid = product_id if product_id is not None else _default_product(t)
    v = _product_versions(t, pid)
    return v.select("product_id", "product_name", "category", "load_date", "load_end_date").orderBy("load_date")



def customer_moves_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose address changed, from the location history.

    One row per customer with two or more address versions: ``moves`` (the
    number of changes), the region of the first and of the current version,
    and when the current version started.
    """
    sat = wide_tables(spark, folder)["sat_customer_location_wide"]
    per_customer = sat.groupBy("hub_customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("moves"),
        F.min_by("region", "load_date").alias("first_region"),
        F.max_by("region", "load_date").alias("current_region"),
        F.max("load_date").alias("moved_at"),
    ).where(F.col("moves") >= 1)
    hub = wide_tables(spark, folder)["hub_customer_wide"].select("hub_customer_id", "customer_id")
    return per_customer.join(hub, "hub_customer_id").select(
        "hub_customer_id", "customer_id", "moves", "first_region", "current_region", "moved_at")


def ship_delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per ship mode, over the current state of each line.

    Ship modes are compared after trimming and upper-casing, since the feed
    spells them in several ways; lines without a ship date are left out.
    Lines shipped before they were ordered fail validation and do not count.
    """
    lines = latest_lines(read_order_lines(spark, folder)).where(F.col("ship_date").isNotNull())
    delay = F.datediff("ship_date", "order_date")
    return lines.groupBy(F.upper(F.trim("ship_mode")).alias("ship_mode")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(delay).cast("decimal(10,2)").alias("avg_days"),
        F.max(delay).alias("max_days"),
    )
