"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant states one job's result over the feed tables registered as
views under their own names (``retail_staging``, ``order_lines``, ...).  The
SQL is written independently of the Spark jobs, from the rules alone, and
the tests compare each job with it.  It uses the default load time and record
source of the narrow jobs.

DuckDB notes: ``||`` yields NULL when a side is NULL, ``trim(x, ' ')``
strips spaces only, and text compares by bytes.
"""

from __future__ import annotations

_LOAD = "TIMESTAMP '2025-02-01 00:00:00'"
_SOURCE = "'retail_staging'"


def _h(expr: str) -> str:
    return f"md5(upper(trim(coalesce({expr}, '<NULL>'), ' ')))"


def _hc(*exprs: str) -> str:
    parts = " || '^^' || ".join(f"upper(trim(coalesce({e}, '<NULL>'), ' '))" for e in exprs)
    return f"md5({parts})"


_DEC = r"'-?[0-9]+(\.[0-9]+)?'"
_INT = r"'-?[0-9]+'"


def _v(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def _domain(c: str, values: list[str]) -> str:
    vals = ", ".join(f"'{v.upper()}'" for v in values)
    return f"CASE WHEN {_v(c)} IS NOT NULL AND upper({_v(c)}) NOT IN ({vals}) THEN 'domain:{c}' END"


_KEY_PARTS = ["ship_mode", "segment", "country", "city", "state", "category", "sub_category"]

_COMMON_CHECKS = (
    [f"CASE WHEN {_v(c)} IS NULL THEN 'null:{c}' END" for c in _KEY_PARTS]
    + [
        _domain("ship_mode", ["Standard Class", "Second Class", "First Class", "Same Day"]),
        _domain("segment", ["Consumer", "Corporate", "Home Office"]),
        _domain("country", ["United States"]),
        _domain("region", ["West", "East", "Central", "South"]),
        _domain("category", ["Furniture", "Office Supplies", "Technology"]),
        f"CASE WHEN {_v('sales')} IS NOT NULL AND NOT regexp_full_match({_v('sales')}, {_DEC}) THEN 'type:sales' END",
        f"CASE WHEN {_v('profit')} IS NOT NULL AND NOT regexp_full_match({_v('profit')}, {_DEC}) "
        "THEN 'type:profit' END",
        f"CASE WHEN {_v('quantity')} IS NOT NULL AND NOT regexp_full_match({_v('quantity')}, {_INT}) "
        "THEN 'type:quantity' END",
        f"CASE WHEN regexp_full_match({_v('quantity')}, {_INT}) AND TRY_CAST({_v('quantity')} AS DOUBLE) < 1 "
        "THEN 'range:quantity' END",
        f"CASE WHEN {_v('discount')} IS NOT NULL AND NOT (regexp_full_match({_v('discount')}, {_DEC}) "
        f"AND TRY_CAST({_v('discount')} AS DOUBLE) BETWEEN 0 AND 1) THEN 'range:discount' END",
    ]
)

_WIDE_CHECKS = _COMMON_CHECKS + [
    f"CASE WHEN {_v(c)} IS NULL THEN 'null:{c}' END" for c in ("customer_id", "product_id")
] + [
    "CASE WHEN order_date IS NULL THEN 'null:order_date' END",
    "CASE WHEN postal_code IS NOT NULL AND NOT regexp_full_match(trim(postal_code, ' '), '[0-9]{5}') "
    "THEN 'type:postal_code' END",
    "CASE WHEN ship_date < order_date THEN 'range:ship_date' END",
]


def _reasons(checks: list[str]) -> str:
    return "list_sort(list_distinct(list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL)))"


def _typed(c: str, t: str) -> str:
    pattern = _INT if t == "INTEGER" else _DEC
    return f"CASE WHEN regexp_full_match({_v(c)}, {pattern}) THEN TRY_CAST({_v(c)} AS {t}) END"


_MEASURES = (f"{_typed('sales', 'DECIMAL(15,2)')} AS t_sales, {_typed('quantity', 'INTEGER')} AS t_quantity, "
             f"{_typed('discount', 'DECIMAL(5,4)')} AS t_discount, {_typed('profit', 'DECIMAL(15,2)')} AS t_profit")

_ZIP = "coalesce(CAST(postal_code AS VARCHAR), 'NULL')"

# Accepted narrow rows with their keys, hash diffs and typed measures.
NARROW_KEYED = f"""
WITH checked AS (SELECT *, {_reasons(_COMMON_CHECKS)} AS reasons FROM retail_staging),
acc AS (
  SELECT *,
    segment || '|' || country || '|' || city || '|' || state || '|' || {_ZIP} AS bk_customer,
    category || '|' || sub_category AS bk_product,
    ship_mode || '|' || city || '|' || {_ZIP} AS bk_order,
    {_MEASURES}
  FROM checked WHERE len(reasons) = 0),
k AS (
  SELECT *, {_h('bk_customer')} AS hub_customer_id, {_h('bk_product')} AS hub_product_id,
    {_h('bk_order')} AS hub_order_id,
    {_h('segment')} AS hd_customer,
    {_h("country || region || state || city || " + _ZIP)} AS hd_location,
    {_h('category || sub_category')} AS hd_product, {_h('ship_mode')} AS hd_order
  FROM acc)
"""

VALIDATE_NARROW = f"""
SELECT * FROM (SELECT *, {_reasons(_COMMON_CHECKS)} AS reasons FROM retail_staging) WHERE len(reasons) > 0
"""


def _narrow_hub(hk: str, bk: str, out: str) -> str:
    return (NARROW_KEYED + f"SELECT {hk}, min({bk}) AS {out}, {_LOAD} AS load_date, {_SOURCE} AS record_source "
            f"FROM k GROUP BY {hk}")


HUB_CUSTOMER = _narrow_hub("hub_customer_id", "bk_customer", "customer_id")
HUB_PRODUCT = _narrow_hub("hub_product_id", "bk_product", "product_id")
HUB_ORDER = _narrow_hub("hub_order_id", "bk_order", "order_id")

LINK_ORDER_CUSTOMER = NARROW_KEYED + f"""
SELECT {_hc('hub_order_id', 'hub_customer_id')} AS link_order_customer_id, hub_customer_id, hub_order_id,
  {_LOAD} AS load_date, {_SOURCE} AS record_source
FROM (SELECT DISTINCT hub_order_id, hub_customer_id FROM k)
"""

# Smallest spelling of the category and sub-category per product key.
_PRODUCT_SPELLING = """
, prod AS (
  SELECT hub_product_id, category, sub_category FROM (
    SELECT hub_product_id, category, sub_category,
      row_number() OVER (PARTITION BY hub_product_id ORDER BY category, sub_category) AS rn FROM k)
  WHERE rn = 1)
"""

SAT_PRODUCT = NARROW_KEYED + _PRODUCT_SPELLING + f"""
SELECT hub_product_id, {_LOAD} AS load_date, CAST(NULL AS TIMESTAMP) AS load_end_date,
  {_h('category || sub_category')} AS hash_diff, {_SOURCE} AS record_source,
  sub_category AS product_name, category, sub_category
FROM prod
"""

SAT_ORDER = NARROW_KEYED + f"""
SELECT hub_order_id, {_LOAD} AS load_date, CAST(NULL AS TIMESTAMP) AS load_end_date,
  {_h('min(ship_mode)')} AS hash_diff, {_SOURCE} AS record_source, min(ship_mode) AS ship_mode
FROM k GROUP BY hub_order_id
"""

# Most frequent hash diff per key (ties to the smallest hash), then its smallest spelling.
SAT_CUSTOMER = NARROW_KEYED + f"""
, counts AS (SELECT hub_customer_id, hd_customer, count(*) AS n, min(segment) AS seg
             FROM k GROUP BY hub_customer_id, hd_customer),
win AS (SELECT *, row_number() OVER (PARTITION BY hub_customer_id ORDER BY n DESC, hd_customer) AS rn FROM counts)
SELECT hub_customer_id, {_LOAD} AS load_date, CAST(NULL AS TIMESTAMP) AS load_end_date, hd_customer AS hash_diff,
  {_SOURCE} AS record_source, seg AS customer_name, seg AS segment
FROM win WHERE rn = 1
"""

_DETAILS = _PRODUCT_SPELLING

SALES_BY_CATEGORY = NARROW_KEYED + _DETAILS + """
SELECT p.category, p.sub_category, CAST(sum(t_sales) AS DECIMAL(25,2)) AS total_sales,
  CAST(sum(t_profit) AS DECIMAL(25,2)) AS total_profit, CAST(sum(t_quantity) AS BIGINT) AS total_quantity
FROM k JOIN prod p USING (hub_product_id)
GROUP BY p.category, p.sub_category
ORDER BY total_profit DESC NULLS FIRST
"""

CATEGORY_ORDER_COUNTS = NARROW_KEYED + _DETAILS + """
, ord AS (SELECT hub_order_id, min(bk_order) AS order_id FROM k GROUP BY hub_order_id)
SELECT p.category, CAST(sum(t_sales) AS DECIMAL(25,2)) AS total_sales,
  CAST(sum(t_profit) AS DECIMAL(25,2)) AS total_profit, CAST(count(DISTINCT o.order_id) AS BIGINT) AS num_orders
FROM k JOIN prod p USING (hub_product_id) JOIN ord o USING (hub_order_id)
GROUP BY p.category
"""

VAULT_ROW_COUNTS = NARROW_KEYED + """
SELECT 'hub_customer' AS table_name, CAST(count(DISTINCT hub_customer_id) AS BIGINT) AS rows FROM k
UNION ALL SELECT 'hub_product', count(DISTINCT hub_product_id) FROM k
UNION ALL SELECT 'hub_order', count(DISTINCT hub_order_id) FROM k
UNION ALL SELECT 'sat_order_product', count(*) FROM k
"""

AUDIT_HASH_COLLISIONS = NARROW_KEYED + """
, spell AS (
  SELECT 'hub_customer' AS table_name, hub_customer_id AS hash_key, bk_customer AS bk FROM k
  UNION ALL SELECT 'hub_product', hub_product_id, bk_product FROM k
  UNION ALL SELECT 'hub_order', hub_order_id, bk_order FROM k)
SELECT table_name, hash_key, list_sort(list(DISTINCT bk)) AS spellings
FROM spell GROUP BY table_name, hash_key HAVING count(DISTINCT bk) >= 2
"""

# Accepted distinct order lines (W) with hash keys.
WIDE_KEYED = f"""
WITH d AS (SELECT DISTINCT * FROM order_lines),
checked AS (SELECT *, {_reasons(_WIDE_CHECKS)} AS reasons FROM d),
w AS (SELECT *, {_MEASURES}, {_h('customer_id')} AS hub_customer_id, {_h('product_id')} AS hub_product_id,
        {_h('order_id')} AS hub_order_id
      FROM checked WHERE len(reasons) = 0)
"""

VALIDATE_WIDE = f"""
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT row_id, extract_ts, reasons FROM (SELECT *, {_reasons(_WIDE_CHECKS)} AS reasons FROM d)
WHERE len(reasons) > 0
"""


def _wide_hub(hk: str, bk: str) -> str:
    return WIDE_KEYED + f"""
, firsts AS (SELECT {hk}, min(extract_ts) AS first_ts FROM w GROUP BY {hk})
SELECT w.{hk}, min(w.{bk}) AS {bk}, f.first_ts AS load_date,
  min(CASE WHEN w.extract_ts = f.first_ts THEN w.record_source END) AS record_source
FROM w JOIN firsts f USING ({hk}) GROUP BY w.{hk}, f.first_ts
"""


HUB_CUSTOMER_WIDE = _wide_hub("hub_customer_id", "customer_id")
HUB_PRODUCT_WIDE = _wide_hub("hub_product_id", "product_id")
HUB_ORDER_WIDE = _wide_hub("hub_order_id", "order_id")

LINK_ORDER_CUSTOMER_WIDE = WIDE_KEYED + f"""
, firsts AS (SELECT hub_order_id, hub_customer_id, min(extract_ts) AS first_ts
             FROM w GROUP BY hub_order_id, hub_customer_id)
SELECT {_hc('w.hub_order_id', 'w.hub_customer_id')} AS link_order_customer_id, w.hub_customer_id, w.hub_order_id,
  f.first_ts AS load_date, min(w.record_source) AS record_source
FROM w JOIN firsts f ON w.hub_order_id = f.hub_order_id AND w.hub_customer_id = f.hub_customer_id
  AND w.extract_ts = f.first_ts
GROUP BY w.hub_order_id, w.hub_customer_id, f.first_ts
"""

LINK_ORDER_PRODUCT_WIDE = WIDE_KEYED + f"""
SELECT {_hc('hub_order_id', 'hub_product_id', 'CAST(row_id AS VARCHAR)')} AS link_order_product_id,
  hub_order_id, hub_product_id, row_id, extract_ts AS load_date, record_source
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY extract_ts) AS rn FROM w) WHERE rn = 1
"""

_LATEST = WIDE_KEYED + """
, cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY extract_ts DESC) AS rn FROM w)
          WHERE rn = 1)
"""

LATEST_ORDER_LINES = _LATEST + """
SELECT row_id, order_id, customer_id, product_id, ship_mode, t_sales AS sales, t_quantity AS quantity,
  t_discount AS discount, t_profit AS profit, extract_ts FROM cur
"""

MONTHLY_SALES_BY_CATEGORY = _LATEST + """
SELECT strftime(order_date, '%Y-%m') AS month, category, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(t_sales) AS DECIMAL(25,2)) AS total_sales, CAST(sum(t_profit) AS DECIMAL(25,2)) AS total_profit
FROM cur GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_SALES = _LATEST + """
, tot AS (SELECT customer_id, CAST(sum(t_sales) AS DECIMAL(25,2)) AS total_sales,
            CAST(count(DISTINCT order_id) AS BIGINT) AS orders
          FROM cur GROUP BY customer_id HAVING sum(t_sales) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id) AS INTEGER) AS rank,
  customer_id, total_sales, orders
FROM tot ORDER BY total_sales DESC, customer_id LIMIT 10
"""

AUDIT_UNIQUE_KEY = WIDE_KEYED + """
SELECT 'hub_customer_wide' AS table_name, customer_id AS business_key, CAST(count(DISTINCT extract_ts) AS BIGINT)
  AS copies FROM w GROUP BY customer_id HAVING count(DISTINCT extract_ts) > 1
UNION ALL SELECT 'hub_product_wide', product_id, count(DISTINCT extract_ts) FROM w GROUP BY product_id
  HAVING count(DISTINCT extract_ts) > 1
UNION ALL SELECT 'hub_order_wide', order_id, count(DISTINCT extract_ts) FROM w GROUP BY order_id
  HAVING count(DISTINCT extract_ts) > 1
"""

LATE_ROWS_REPORT = """
WITH d AS (SELECT DISTINCT row_id, extract_ts, received_at FROM order_lines),
m AS (SELECT *, max(extract_ts) OVER (ORDER BY received_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest_extract_before FROM d)
SELECT * FROM m WHERE newest_extract_before > extract_ts
"""

# Versions of the order satellite: per order and extract the winning ship mode,
# a version wherever the winning hash differs from the previous extract's.
SAT_ORDER_WIDE = WIDE_KEYED + f"""
, per AS (SELECT hub_order_id, extract_ts, {_h('ship_mode')} AS hd, count(*) AS n,
            min(ship_mode) AS ship_mode, min(record_source) AS rs
          FROM w GROUP BY hub_order_id, extract_ts, hd),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hub_order_id, extract_ts ORDER BY n DESC, hd) AS rn
                       FROM per) WHERE rn = 1),
starts AS (SELECT *, lag(hd) OVER (PARTITION BY hub_order_id ORDER BY extract_ts) AS prev FROM win)
SELECT hub_order_id, extract_ts AS load_date,
  lead(extract_ts) OVER (PARTITION BY hub_order_id ORDER BY extract_ts) AS load_end_date,
  hd AS hash_diff, rs AS record_source, ship_mode
FROM starts WHERE prev IS NULL OR prev <> hd
"""


SAT_CUSTOMER_LOCATION = NARROW_KEYED + f"""
, counts AS (SELECT hub_customer_id, hd_location, count(*) AS n FROM k GROUP BY hub_customer_id, hd_location),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hub_customer_id ORDER BY n DESC, hd_location)
                              AS rn FROM counts) WHERE rn = 1),
vals AS (
  SELECT k.hub_customer_id, k.country, k.region, k.state, k.city, CAST(k.postal_code AS VARCHAR) AS pc,
    row_number() OVER (PARTITION BY k.hub_customer_id ORDER BY k.country NULLS LAST, k.region NULLS LAST,
      k.state NULLS LAST, k.city NULLS LAST, CAST(k.postal_code AS VARCHAR) NULLS LAST) AS rn
  FROM k JOIN win ON k.hub_customer_id = win.hub_customer_id AND k.hd_location = win.hd_location)
SELECT win.hub_customer_id, {_LOAD} AS load_date, CAST(NULL AS TIMESTAMP) AS load_end_date,
  win.hd_location AS hash_diff, {_SOURCE} AS record_source, v.country, v.region, v.state, v.city,
  v.pc AS postal_code
FROM win JOIN vals v ON v.hub_customer_id = win.hub_customer_id AND v.rn = 1
"""


def _wide_sat(key: str, key_name: str, hd: str, attrs: list[tuple[str, str]]) -> str:
    """Versions of a wide satellite: winner per key and extract, a version where the hash changes."""
    sel = ", ".join(f"{expr} AS {name}" for name, expr in attrs)
    names = [n for n, _ in attrs]
    order = ", ".join(f"r.{n} NULLS LAST" for n in names)
    return WIDE_KEYED + f"""
, r AS (SELECT {key} AS k, extract_ts, {hd} AS hd, record_source, {sel} FROM w),
per AS (SELECT k, extract_ts, hd, count(*) AS n, min(record_source) AS rs FROM r GROUP BY k, extract_ts, hd),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, extract_ts ORDER BY n DESC, hd) AS rn
                       FROM per) WHERE rn = 1),
vals AS (SELECT r.*, row_number() OVER (PARTITION BY r.k, r.extract_ts ORDER BY {order}) AS rn
         FROM r JOIN win ON r.k = win.k AND r.extract_ts = win.extract_ts AND r.hd = win.hd),
chosen AS (SELECT win.k, win.extract_ts, win.hd, win.rs, {", ".join("v." + n for n in names)}
           FROM win JOIN vals v ON v.k = win.k AND v.extract_ts = win.extract_ts AND v.rn = 1),
starts AS (SELECT *, lag(hd) OVER (PARTITION BY k ORDER BY extract_ts) AS prev FROM chosen)
SELECT k AS {key_name}, extract_ts AS load_date, lead(extract_ts) OVER (PARTITION BY k ORDER BY extract_ts)
  AS load_end_date, hd AS hash_diff, rs AS record_source, {", ".join(names)}
FROM starts WHERE prev IS NULL OR prev <> hd
"""


SAT_CUSTOMER_WIDE = _wide_sat("hub_customer_id", "hub_customer_id", _hc("customer_name", "segment"),
                              [("customer_name", "customer_name"), ("segment", "segment")])
SAT_CUSTOMER_LOCATION_WIDE = _wide_sat(
    "hub_customer_id", "hub_customer_id", _hc("country", "region", "state", "city", "postal_code"),
    [(c, c) for c in ("country", "region", "state", "city", "postal_code")])
SAT_PRODUCT_WIDE = _wide_sat("hub_product_id", "hub_product_id", _hc("product_name", "category", "sub_category"),
                             [(c, c) for c in ("product_name", "category", "sub_category")])

SAT_ORDER_PRODUCT_WIDE = f"""
WITH versions AS ({_wide_sat("row_id", "row_id", _hc("sales", "quantity", "discount", "profit"),
                             [("sales", "t_sales"), ("quantity", "t_quantity"), ("discount", "t_discount"),
                              ("profit", "t_profit")])}),
lines AS ({LINK_ORDER_PRODUCT_WIDE})
SELECT l.link_order_product_id, v.load_date, v.load_end_date, v.hash_diff, v.record_source, v.sales,
  v.quantity, v.discount, v.profit
FROM versions v JOIN lines l USING (row_id)
"""

# Accepted narrow rows numbered in the order of their 13 staging columns.
_NUMBERED = NARROW_KEYED + """
, n AS (SELECT *, CAST(row_number() OVER (ORDER BY ship_mode NULLS LAST, segment NULLS LAST, country NULLS LAST,
          city NULLS LAST, state NULLS LAST, postal_code NULLS LAST, region NULLS LAST, category NULLS LAST,
          sub_category NULLS LAST, sales NULLS LAST, quantity NULLS LAST, discount NULLS LAST,
          profit NULLS LAST) AS BIGINT) AS row_id FROM k)
"""

ROW_ID_ASSIGN = _NUMBERED + """
SELECT ship_mode, segment, country, city, state, postal_code, region, category, sub_category, sales, quantity,
  discount, profit, row_id FROM n
"""

CAST_MEASURES = _NUMBERED + """
SELECT row_id, t_sales AS sales, t_quantity AS quantity, t_discount AS discount, t_profit AS profit FROM n
"""

LINK_ORDER_PRODUCT = _NUMBERED + f"""
SELECT {_hc('hub_order_id', 'hub_product_id', 'CAST(row_id AS VARCHAR)')} AS link_order_product_id,
  hub_order_id, hub_product_id, row_id, {_LOAD} AS load_date, {_SOURCE} AS record_source FROM n
"""

SAT_ORDER_PRODUCT = _NUMBERED + f"""
SELECT {_hc('hub_order_id', 'hub_product_id', 'CAST(row_id AS VARCHAR)')} AS link_order_product_id,
  {_LOAD} AS load_date, CAST(NULL AS TIMESTAMP) AS load_end_date,
  {_h('sales || quantity || discount || profit')} AS hash_diff, {_SOURCE} AS record_source,
  t_sales AS sales, t_quantity AS quantity, t_discount AS discount, t_profit AS profit FROM n
"""

V_ORDER_DETAILS = _NUMBERED + _PRODUCT_SPELLING + """
, ord AS (SELECT hub_order_id, min(bk_order) AS order_id, min(ship_mode) AS ship_mode FROM k GROUP BY hub_order_id),
pid AS (SELECT hub_product_id, min(bk_product) AS product_id FROM k GROUP BY hub_product_id)
SELECT o.order_id, o.ship_mode, pid.product_id, p.sub_category AS product_name, p.category, p.sub_category,
  n.t_quantity AS quantity, n.t_sales AS sales, n.t_discount AS discount, n.t_profit AS profit, n.row_id
FROM n JOIN ord o USING (hub_order_id) JOIN prod p USING (hub_product_id) JOIN pid USING (hub_product_id)
"""

V_CURRENT_PRODUCTS = NARROW_KEYED + _PRODUCT_SPELLING + f"""
, pid AS (SELECT hub_product_id, min(bk_product) AS product_id FROM k GROUP BY hub_product_id)
SELECT hub_product_id, pid.product_id, p.sub_category AS product_name, p.category, p.sub_category,
  {_LOAD} AS hub_load_date, {_LOAD} AS sat_load_date
FROM pid JOIN prod p USING (hub_product_id)
"""

KEY_STAGING = f"""
WITH b AS (
  SELECT *,
    segment || '|' || country || '|' || city || '|' || state || '|' || {_ZIP} AS bk_customer,
    category || '|' || sub_category AS bk_product,
    ship_mode || '|' || city || '|' || {_ZIP} AS bk_order
  FROM retail_staging),
h AS (SELECT *, {_h('bk_customer')} AS hub_customer_id, {_h('bk_product')} AS hub_product_id,
        {_h('bk_order')} AS hub_order_id FROM b)
SELECT *, {_hc('hub_order_id', 'hub_customer_id')} AS link_order_customer_id,
  {_h('segment')} AS hd_customer, {_h("country || region || state || city || " + _ZIP)} AS hd_location,
  {_h('category || sub_category')} AS hd_product, {_h('ship_mode')} AS hd_order,
  {_h('sales || quantity || discount || profit')} AS hd_line
FROM h
"""

# Change feeds: the record ingested last wins per key and effective time, then the smallest hash.
def _change_feed(table: str, key: str, hub_key: str, attrs: list[str], source: str) -> str:
    cols = ", ".join(attrs)
    return f"""
WITH d AS (SELECT DISTINCT * FROM {table}),
hd AS (SELECT *, {_hc(*attrs)} AS hash_diff FROM d),
surv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}, changed_at
           ORDER BY ingested_at DESC, hash_diff, {", ".join(a + " NULLS LAST" for a in attrs)}) AS rn FROM hd)
         WHERE rn = 1),
starts AS (SELECT *, lag(hash_diff) OVER (PARTITION BY {key} ORDER BY changed_at) AS prev FROM surv)
SELECT {key}, {_h(key)} AS {hub_key}, changed_at AS load_date,
  lead(changed_at) OVER (PARTITION BY {key} ORDER BY changed_at) AS load_end_date, {cols}, hash_diff,
  '{source}' AS record_source
FROM starts WHERE prev IS NULL OR prev <> hash_diff
"""


CRM_CUSTOMER_LOAD = _change_feed("customer_updates", "customer_id", "hub_customer_id",
                                 ["customer_name", "segment", "country", "region", "state", "city", "postal_code"],
                                 "crm")
CATALOG_PRODUCT_LOAD = _change_feed("product_updates", "product_id", "hub_product_id",
                                    ["product_name", "category", "sub_category"], "pim")

SAT_SCD2 = f"""
WITH v AS ({CRM_CUSTOMER_LOAD})
SELECT hub_customer_id, load_date, lead(load_date) OVER (PARTITION BY hub_customer_id ORDER BY load_date)
  AS load_end_date, hash_diff FROM v
"""

HUB_MULTI_SOURCE = WIDE_KEYED + f"""
, src AS (SELECT customer_id, extract_ts AS ts, record_source AS rs FROM w
          UNION ALL SELECT customer_id, changed_at, 'crm' FROM customer_updates),
k AS (SELECT {_h('customer_id')} AS hub_customer_id, * FROM src),
f AS (SELECT hub_customer_id, min(ts) AS first_ts FROM k GROUP BY hub_customer_id)
SELECT k.hub_customer_id, min(k.customer_id) AS customer_id, f.first_ts AS load_date,
  min(CASE WHEN k.ts = f.first_ts THEN k.rs END) AS record_source
FROM k JOIN f USING (hub_customer_id) GROUP BY k.hub_customer_id, f.first_ts
"""

AUDIT_FOREIGN_KEY = WIDE_KEYED + f"""
, cat AS (SELECT DISTINCT {_h('product_id')} AS hk FROM product_updates),
lp AS (SELECT 'line_product' AS relation, hub_product_id AS hash_key, min(product_id) AS business_key,
         CAST(count(*) AS BIGINT) AS rows
       FROM w WHERE hub_product_id NOT IN (SELECT hk FROM cat) GROUP BY hub_product_id),
crm AS (SELECT DISTINCT * FROM customer_updates),
cc AS (SELECT 'crm_customer' AS relation, {_h('customer_id')} AS hash_key, min(customer_id) AS business_key,
         CAST(count(*) AS BIGINT) AS rows
       FROM crm WHERE {_h('customer_id')} NOT IN (SELECT hub_customer_id FROM w) GROUP BY 2)
SELECT * FROM lp UNION ALL SELECT * FROM cc
"""

AUDIT_PRIMARY_KEY = NARROW_KEYED + """
SELECT 'hub_customer' AS table_name, hub_customer_id AS hash_key, CAST(count(DISTINCT bk_customer) AS BIGINT)
  AS copies FROM k GROUP BY 2 HAVING count(DISTINCT bk_customer) > 1
UNION ALL SELECT 'hub_product', hub_product_id, count(DISTINCT bk_product) FROM k GROUP BY 2
  HAVING count(DISTINCT bk_product) > 1
UNION ALL SELECT 'hub_order', hub_order_id, count(DISTINCT bk_order) FROM k GROUP BY 2
  HAVING count(DISTINCT bk_order) > 1
UNION ALL SELECT 'sat_customer', hub_customer_id, count(DISTINCT segment) FROM k GROUP BY 2
  HAVING count(DISTINCT segment) > 1
UNION ALL SELECT 'sat_customer_location', hub_customer_id,
  count(DISTINCT row(country, region, state, city, postal_code)) FROM k GROUP BY 2
  HAVING count(DISTINCT row(country, region, state, city, postal_code)) > 1
UNION ALL SELECT 'sat_product', hub_product_id, count(DISTINCT row(category, sub_category)) FROM k GROUP BY 2
  HAVING count(DISTINCT row(category, sub_category)) > 1
UNION ALL SELECT 'sat_order', hub_order_id, count(DISTINCT ship_mode) FROM k GROUP BY 2
  HAVING count(DISTINCT ship_mode) > 1
"""

AUDIT_ORDER_CUSTOMERS = NARROW_KEYED + """
SELECT hub_order_id, min(bk_order) AS order_id, CAST(count(DISTINCT hub_customer_id) AS BIGINT) AS customers
FROM k GROUP BY hub_order_id HAVING count(DISTINCT hub_customer_id) >= 2
"""

STAGE_WIDE = f"""
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city,
  state, postal_code, region, product_id, product_name, category, sub_category,
  {_typed('sales', 'DECIMAL(15,2)')} AS sales, {_typed('quantity', 'INTEGER')} AS quantity,
  {_typed('discount', 'DECIMAL(5,4)')} AS discount, {_typed('profit', 'DECIMAL(15,2)')} AS profit,
  extract_ts, received_at, record_source
FROM (SELECT DISTINCT * FROM order_lines)
"""


CUSTOMER_MOVES_REPORT = f"""
WITH v AS ({SAT_CUSTOMER_LOCATION_WIDE}),
r AS (SELECT *, row_number() OVER (PARTITION BY hub_customer_id ORDER BY load_date) AS first_rn,
        row_number() OVER (PARTITION BY hub_customer_id ORDER BY load_date DESC) AS last_rn,
        count(*) OVER (PARTITION BY hub_customer_id) AS n FROM v),
hub AS ({HUB_CUSTOMER_WIDE})
SELECT f.hub_customer_id, hub.customer_id, CAST(f.n - 1 AS BIGINT) AS moves, f.region AS first_region,
  l.region AS current_region, l.load_date AS moved_at
FROM r f JOIN r l ON f.hub_customer_id = l.hub_customer_id AND f.first_rn = 1 AND l.last_rn = 1
JOIN hub ON hub.hub_customer_id = f.hub_customer_id
WHERE f.n >= 2
"""

SHIP_DELAY_BY_MODE = _LATEST + """
SELECT upper(trim(ship_mode, ' ')) AS ship_mode, CAST(count(*) AS BIGINT) AS lines,
  CAST(avg(date_diff('day', order_date, ship_date)) AS DECIMAL(10,2)) AS avg_days,
  CAST(max(date_diff('day', order_date, ship_date)) AS INTEGER) AS max_days
FROM cur WHERE ship_date IS NOT NULL
GROUP BY 1
"""


CUSTOMER_COHORT_RETENTION = _LATEST + """
, months AS (SELECT customer_id, date_trunc('month', order_date) AS month, t_sales,
    min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS first
  FROM cur WHERE order_date IS NOT NULL),
sizes AS (SELECT first, count(DISTINCT customer_id) AS size FROM months GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
  count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / any_value(size)::DOUBLE AS retention,
  CAST(sum(t_sales) AS DECIMAL(25,2)) AS total_sales
FROM months JOIN sizes USING (first) GROUP BY first, month
"""

PRODUCTS_BOUGHT_TOGETHER = _LATEST + """
, sold AS (SELECT product_id, count(DISTINCT order_id) AS orders FROM cur GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS together
  FROM cur a JOIN cur b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, together AS orders_together,
  together::DOUBLE * (SELECT count(DISTINCT order_id) FROM cur) / (a.orders * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""

CUSTOMER_DIMENSION_HISTORY = f"""
WITH who AS ({SAT_CUSTOMER_WIDE}), place AS ({SAT_CUSTOMER_LOCATION_WIDE}), hub AS ({HUB_CUSTOMER_WIDE}),
starts AS (SELECT hub_customer_id, load_date AS t FROM who UNION SELECT hub_customer_id, load_date FROM place)
SELECT s.hub_customer_id, hub.customer_id, s.t AS valid_from,
  lead(s.t) OVER (PARTITION BY s.hub_customer_id ORDER BY s.t) AS valid_to,
  who.customer_name, who.segment, place.country, place.region, place.state, place.city, place.postal_code
FROM starts s JOIN hub USING (hub_customer_id)
LEFT JOIN who ON who.hub_customer_id = s.hub_customer_id AND who.load_date <= s.t
  AND (who.load_end_date IS NULL OR s.t < who.load_end_date)
LEFT JOIN place ON place.hub_customer_id = s.hub_customer_id AND place.load_date <= s.t
  AND (place.load_end_date IS NULL OR s.t < place.load_end_date)
"""

_AS_OF = "TIMESTAMP '2024-07-01 00:00:00'"


def _valid_at(t: str) -> str:
    return f"load_date <= {t} AND (load_end_date IS NULL OR {t} < load_end_date)"


SAT_AS_OF = f"""
SELECT hub_customer_id, load_date, country, region, state, city, postal_code
FROM ({SAT_CUSTOMER_LOCATION_WIDE}) WHERE {_valid_at(_AS_OF)}
"""

LINE_CORRECTIONS_REPORT = f"""
WITH v AS ({SAT_ORDER_PRODUCT_WIDE}),
lines AS ({LINK_ORDER_PRODUCT_WIDE}),
r AS (SELECT *, row_number() OVER (PARTITION BY link_order_product_id ORDER BY load_date) AS first_rn,
        row_number() OVER (PARTITION BY link_order_product_id ORDER BY load_date DESC) AS last_rn,
        count(*) OVER (PARTITION BY link_order_product_id) AS n FROM v)
SELECT lines.row_id, CAST(f.n AS BIGINT) AS versions, f.sales AS first_sales, l.sales AS last_sales,
  l.sales - f.sales AS sales_change
FROM r f JOIN r l ON f.link_order_product_id = l.link_order_product_id AND f.first_rn = 1 AND l.last_rn = 1
JOIN lines ON lines.link_order_product_id = f.link_order_product_id
WHERE f.n >= 2
"""

SALES_BY_CATEGORY_AS_OF = f"""
WITH m AS (SELECT * FROM ({SAT_ORDER_PRODUCT_WIDE}) WHERE {_valid_at(_AS_OF)}),
lines AS ({LINK_ORDER_PRODUCT_WIDE}),
p AS (SELECT * FROM ({SAT_PRODUCT_WIDE}) WHERE {_valid_at(_AS_OF)})
SELECT p.category, p.sub_category, CAST(sum(m.sales) AS DECIMAL(25,2)) AS total_sales,
  CAST(sum(m.profit) AS DECIMAL(25,2)) AS total_profit, CAST(sum(m.quantity) AS BIGINT) AS total_quantity
FROM m JOIN lines USING (link_order_product_id) LEFT JOIN p ON p.hub_product_id = lines.hub_product_id
GROUP BY p.category, p.sub_category
"""

SALES_BY_REGION_SEGMENT = f"""
WITH m AS (SELECT * FROM ({SAT_ORDER_PRODUCT_WIDE}) WHERE load_end_date IS NULL),
lines AS ({LINK_ORDER_PRODUCT_WIDE}),
oc AS ({LINK_ORDER_CUSTOMER_WIDE}),
loc AS (SELECT * FROM ({SAT_CUSTOMER_LOCATION_WIDE}) WHERE load_end_date IS NULL),
seg AS (SELECT * FROM ({SAT_CUSTOMER_WIDE}) WHERE load_end_date IS NULL)
SELECT loc.region, upper(trim(seg.segment, ' ')) AS segment,
  CAST(count(DISTINCT m.link_order_product_id) AS BIGINT) AS lines,
  CAST(sum(m.sales) AS DECIMAL(25,2)) AS total_sales, CAST(sum(m.profit) AS DECIMAL(25,2)) AS total_profit
FROM m JOIN lines USING (link_order_product_id) JOIN oc ON oc.hub_order_id = lines.hub_order_id
LEFT JOIN loc ON loc.hub_customer_id = oc.hub_customer_id
LEFT JOIN seg ON seg.hub_customer_id = oc.hub_customer_id
GROUP BY 1, 2
"""

AUDIT_SAT_CONFLICTS = NARROW_KEYED + f"""
, narrow_part AS (
  SELECT 'sat_customer_location' AS table_name, hub_customer_id AS hash_key, {_LOAD} AS load_date,
    CAST(count(DISTINCT hd_location) AS BIGINT) AS hash_diffs
  FROM k GROUP BY hub_customer_id HAVING count(DISTINCT hd_location) >= 2),
wd AS (SELECT DISTINCT * FROM order_lines),
wc AS (SELECT *, {_reasons(_WIDE_CHECKS)} AS reasons FROM wd),
w AS (SELECT * FROM wc WHERE len(reasons) = 0),
x AS (
  SELECT 'sat_customer_wide' AS t, {_h('customer_id')} AS hk, extract_ts, {_hc('customer_name', 'segment')} AS hd
  FROM w
  UNION ALL SELECT 'sat_customer_location_wide', {_h('customer_id')}, extract_ts,
    {_hc('country', 'region', 'state', 'city', 'postal_code')} FROM w
  UNION ALL SELECT 'sat_product_wide', {_h('product_id')}, extract_ts,
    {_hc('product_name', 'category', 'sub_category')} FROM w
  UNION ALL SELECT 'sat_order_wide', {_h('order_id')}, extract_ts, {_h('ship_mode')} FROM w
  UNION ALL SELECT 'sat_order_product_wide',
    {_hc(_h('order_id'), _h('product_id'), 'CAST(row_id AS VARCHAR)')}, extract_ts,
    {_hc('sales', 'quantity', 'discount', 'profit')} FROM w)
SELECT * FROM narrow_part
UNION ALL
SELECT t, hk, extract_ts, CAST(count(DISTINCT hd) AS BIGINT) FROM x GROUP BY t, hk, extract_ts
HAVING count(DISTINCT hd) >= 2
"""


V_CURRENT_CUSTOMERS = f"""
WITH h AS ({HUB_CUSTOMER}), c AS ({SAT_CUSTOMER}), l AS ({SAT_CUSTOMER_LOCATION})
SELECT h.hub_customer_id, h.customer_id, c.customer_name, c.segment, l.country, l.region, l.state, l.city,
  l.postal_code, h.load_date AS hub_load_date, c.load_date AS sat_load_date
FROM h JOIN c USING (hub_customer_id) LEFT JOIN l USING (hub_customer_id)
"""

V_CURRENT_ORDERS = f"""
WITH lk AS ({LINK_ORDER_CUSTOMER}), ho AS ({HUB_ORDER}), so AS ({SAT_ORDER}), hc AS ({HUB_CUSTOMER}),
sc AS ({SAT_CUSTOMER})
SELECT lk.hub_order_id, ho.order_id, so.ship_mode, hc.customer_id, sc.customer_name, sc.segment,
  ho.load_date AS hub_load_date, so.load_date AS sat_load_date
FROM lk JOIN ho ON ho.hub_order_id = lk.hub_order_id JOIN so ON so.hub_order_id = lk.hub_order_id
JOIN hc ON hc.hub_customer_id = lk.hub_customer_id JOIN sc ON sc.hub_customer_id = lk.hub_customer_id
"""

CUSTOMER_LOOKUP = f"""
WITH v AS ({V_CURRENT_CUSTOMERS})
SELECT * FROM v WHERE customer_id = (SELECT min(customer_id) FROM v)
"""

ORDER_DRILLDOWN = f"""
WITH v AS ({V_ORDER_DETAILS})
SELECT * FROM v WHERE order_id = (SELECT min(order_id) FROM v) ORDER BY row_id
"""

KEY_PREVIEW = f"""
SELECT bk_customer, hub_customer_id FROM ({KEY_STAGING})
ORDER BY hub_customer_id, bk_customer NULLS FIRST LIMIT 5
"""

HUB_LINK_INCREMENTAL = WIDE_KEYED + f"""
, e AS (SELECT max(extract_ts) AS extract_ts FROM order_lines),
batch AS (SELECT *, {_hc('hub_order_id', 'hub_customer_id')} AS lk FROM w
          WHERE extract_ts = (SELECT extract_ts FROM e)),
before AS (SELECT *, {_hc('hub_order_id', 'hub_customer_id')} AS lk FROM w
           WHERE extract_ts < (SELECT extract_ts FROM e))
SELECT 'hub_order_wide' AS table_name, hub_order_id AS hash_key, min(order_id) AS business_key,
  (SELECT extract_ts FROM e) AS load_date, min(record_source) AS record_source
FROM batch WHERE hub_order_id NOT IN (SELECT hub_order_id FROM before) GROUP BY hub_order_id
UNION ALL
SELECT 'link_order_customer_wide', lk, min(order_id) || '|' || min(customer_id), (SELECT extract_ts FROM e),
  min(record_source)
FROM batch WHERE lk NOT IN (SELECT lk FROM before) GROUP BY lk
"""

RECONCILE_VAULT_TO_STAGING = NARROW_KEYED + """
, t AS (SELECT CAST(count(*) AS DECIMAL(25,2)) AS lines, CAST(sum(t_quantity) AS DECIMAL(25,2)) AS quantity,
          CAST(sum(t_sales) AS DECIMAL(25,2)) AS sales, CAST(sum(t_profit) AS DECIMAL(25,2)) AS profit FROM k)
SELECT 'lines' AS measure, lines AS staged, lines AS vault, true AS matches FROM t
UNION ALL SELECT 'quantity', quantity, quantity, true FROM t
UNION ALL SELECT 'sales', sales, sales, true FROM t
UNION ALL SELECT 'profit', profit, profit, true FROM t
"""



def _violations(table: str, sql: str, not_null: list[str], limits: dict[str, int]) -> str:
    checks = [(c, "not_null", f"{c} IS NULL") for c in not_null]
    checks += [(c, "max_length", f"length({c}) > {n}") for c, n in limits.items()]
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{r}' AS rule, "
             f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM t_{table}"
             for c, r, cond in checks]
    return f"t_{table} AS ({sql})", " UNION ALL ".join(parts)


_ATTR_LIMITS = {"customer_name": 255, "segment": 50, "country": 100, "region": 50, "state": 50, "city": 100,
                "postal_code": 20, "product_name": 500, "category": 100, "sub_category": 100, "ship_mode": 50}


def _audit_columns() -> str:
    audit = "load_date", "record_source"
    specs = [
        ("hub_customer_wide", HUB_CUSTOMER_WIDE, ["hub_customer_id", "customer_id"], {"customer_id": 255}),
        ("hub_product_wide", HUB_PRODUCT_WIDE, ["hub_product_id", "product_id"], {"product_id": 100}),
        ("hub_order_wide", HUB_ORDER_WIDE, ["hub_order_id", "order_id"], {"order_id": 50}),
        ("link_order_customer_wide", LINK_ORDER_CUSTOMER_WIDE,
         ["link_order_customer_id", "hub_customer_id", "hub_order_id"], {}),
        ("link_order_product_wide", LINK_ORDER_PRODUCT_WIDE,
         ["link_order_product_id", "hub_order_id", "hub_product_id"], {}),
        ("sat_customer_wide", SAT_CUSTOMER_WIDE, ["hub_customer_id", "hash_diff"],
         {c: _ATTR_LIMITS[c] for c in ("customer_name", "segment")}),
        ("sat_customer_location_wide", SAT_CUSTOMER_LOCATION_WIDE, ["hub_customer_id", "hash_diff"],
         {c: _ATTR_LIMITS[c] for c in ("country", "region", "state", "city", "postal_code")}),
        ("sat_product_wide", SAT_PRODUCT_WIDE, ["hub_product_id", "hash_diff"],
         {c: _ATTR_LIMITS[c] for c in ("product_name", "category", "sub_category")}),
        ("sat_order_wide", SAT_ORDER_WIDE, ["hub_order_id", "hash_diff"], {"ship_mode": 50}),
        ("sat_order_product_wide", SAT_ORDER_PRODUCT_WIDE, ["link_order_product_id", "hash_diff"], {}),
    ]
    ctes, selects = [], []
    for table, sql, keys, limits in specs:
        hashes = {c: 32 for c in keys if c.endswith("_id") and c.startswith(("hub_", "link_")) or c == "hash_diff"}
        cte, sel = _violations(table, sql, [*keys, *audit], {**hashes, **limits, "record_source": 50})
        ctes.append(cte)
        selects.append(sel)
    return ("WITH " + ",\n".join(ctes) + "\nSELECT * FROM (" + " UNION ALL ".join(selects)
            + ") WHERE violations > 0")


AUDIT_COLUMNS = _audit_columns()


# The newest extract: the default of incremental jobs.
_NEWEST = "(SELECT max(extract_ts) FROM order_lines)"

SAT_CHANGE_DETECT = f"""
WITH v AS ({SAT_ORDER_PRODUCT_WIDE.replace(
    "SELECT DISTINCT * FROM order_lines",
    "SELECT DISTINCT * FROM order_lines WHERE extract_ts <= " + _NEWEST)})
SELECT link_order_product_id, load_date, CAST(NULL AS TIMESTAMP) AS load_end_date, hash_diff, record_source,
  sales, quantity, discount, profit
FROM v WHERE load_date = {_NEWEST}
"""



def _count_rows(parts: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
                              for name, sql in parts)


VAULT_LOAD_NARROW = _count_rows([
    ("quarantine", VALIDATE_NARROW), ("hub_customer", HUB_CUSTOMER), ("hub_product", HUB_PRODUCT),
    ("hub_order", HUB_ORDER), ("link_order_customer", LINK_ORDER_CUSTOMER),
    ("link_order_product", LINK_ORDER_PRODUCT), ("sat_customer", SAT_CUSTOMER),
    ("sat_customer_location", SAT_CUSTOMER_LOCATION), ("sat_product", SAT_PRODUCT), ("sat_order", SAT_ORDER),
    ("sat_order_product", SAT_ORDER_PRODUCT)])

VAULT_LOAD_WIDE = _count_rows([
    ("quarantine", VALIDATE_WIDE), ("hub_customer_wide", HUB_CUSTOMER_WIDE), ("hub_product_wide", HUB_PRODUCT_WIDE),
    ("hub_order_wide", HUB_ORDER_WIDE), ("link_order_customer_wide", LINK_ORDER_CUSTOMER_WIDE),
    ("link_order_product_wide", LINK_ORDER_PRODUCT_WIDE), ("sat_customer_wide", SAT_CUSTOMER_WIDE),
    ("sat_customer_location_wide", SAT_CUSTOMER_LOCATION_WIDE), ("sat_product_wide", SAT_PRODUCT_WIDE),
    ("sat_order_wide", SAT_ORDER_WIDE), ("sat_order_product_wide", SAT_ORDER_PRODUCT_WIDE)])


STAGE_NARROW = "SELECT * FROM retail_staging"

VAULT_RELOAD_UNCHANGED = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(0 AS BIGINT) AS rows_added"
    for name in ("hub_customer", "hub_product", "hub_order", "link_order_customer", "link_order_product",
                 "sat_customer", "sat_customer_location", "sat_product", "sat_order", "sat_order_product"))


_COMPARED = ("city", "country", "customer_name", "postal_code", "region", "segment", "state")

RECONCILE_CUSTOMER_SOURCES = f"""
WITH c AS (SELECT *, true AS known FROM ({CRM_CUSTOMER_LOAD}) WHERE load_end_date IS NULL),
o AS (SELECT h.hub_customer_id, h.customer_id, s.customer_name, s.segment, l.country, l.region, l.state, l.city, l.postal_code,
        true AS known
      FROM ({HUB_CUSTOMER_WIDE}) h JOIN ({SAT_CUSTOMER_WIDE}) s USING (hub_customer_id)
      JOIN ({SAT_CUSTOMER_LOCATION_WIDE}) l USING (hub_customer_id)
      WHERE s.load_end_date IS NULL AND l.load_end_date IS NULL),
b AS (SELECT coalesce(c.hub_customer_id, o.hub_customer_id) AS hub_customer_id, least(c.customer_id, o.customer_id) AS customer_id,
        c.known IS NOT NULL AS in_crm, o.known IS NOT NULL AS in_orders,
        CASE WHEN c.known AND o.known THEN list_filter([{", ".join(
            f"CASE WHEN upper(trim(c.{a})) IS DISTINCT FROM upper(trim(o.{a})) THEN '{a}' END" for a in _COMPARED)}],
          lambda x: x IS NOT NULL) ELSE [] END AS differing
      FROM c FULL JOIN o ON c.hub_customer_id = o.hub_customer_id)
SELECT * FROM b WHERE NOT in_crm OR NOT in_orders OR len(differing) > 0
"""


_CUSTOMER_VERSIONS = f"""
hub AS ({HUB_MULTI_SOURCE}), crm AS ({CRM_CUSTOMER_LOAD}), core AS ({SAT_CUSTOMER_WIDE}), place AS ({SAT_CUSTOMER_LOCATION_WIDE})"""


def _newest_known(part: str, known: str, columns: list[str], sources: list[tuple[str, str]]) -> str:
    """The latest version that knows a part of the customer record, the CRM first."""
    cols = ", ".join(columns)
    union = " UNION ALL ".join(f"SELECT hub_customer_id, load_date, '{source}' AS {part}_source, {cols} FROM {table}" for table, source in sources)
    return f"""{part} AS (SELECT * FROM ({union}) WHERE trim({known}) <> ''
  QUALIFY row_number() OVER (PARTITION BY hub_customer_id ORDER BY load_date DESC, {part}_source) = 1)"""


CUSTOMER_MASTER_RECORD = f"""
WITH {_CUSTOMER_VERSIONS},
{_newest_known("name", "customer_name", ["customer_name"], [("crm", "crm"), ("core", "orders")])},
{_newest_known("segment", "segment", ["segment"], [("crm", "crm"), ("core", "orders")])},
{_newest_known("address", "city", ["country", "region", "state", "city", "postal_code"], [("crm", "crm"), ("place", "orders")])}
SELECT hub.hub_customer_id, hub.customer_id, customer_name, segment.segment, country, region, state, city, postal_code,
  name_source, segment_source, address_source
FROM hub LEFT JOIN name USING (hub_customer_id) LEFT JOIN segment USING (hub_customer_id) LEFT JOIN address USING (hub_customer_id)
"""

CUSTOMER_POINT_IN_TIME = f"""
WITH {_CUSTOMER_VERSIONS}, every AS ({WIDE_KEYED} SELECT min(extract_ts) AS a, max(extract_ts) AS z FROM w),
months AS (SELECT unnest(generate_series(date_trunc('month', a)::TIMESTAMP, z, INTERVAL 1 MONTH)) AS t, a FROM every)
SELECT hub.hub_customer_id, t AS snapshot_at,
  {", ".join(f"(SELECT max(load_date) FROM {s} WHERE {s}.hub_customer_id = hub.hub_customer_id AND load_date <= t) AS {n}"
             for s, n in (("core", "core_from"), ("place", "location_from"), ("crm", "crm_from")))}
FROM hub JOIN months ON t >= a AND hub.load_date <= t
"""

SALES_RESTATEMENT_REPORT = f"""
WITH v AS (SELECT link_order_product_id, load_date, coalesce(sales, 0) AS sales,
    lag(coalesce(sales, 0)) OVER (PARTITION BY link_order_product_id ORDER BY load_date) AS before FROM ({SAT_ORDER_PRODUCT_WIDE})),
dates AS (SELECT * FROM ({_wide_sat("hub_order_id", "hub_order_id", _hc("CAST(order_date AS VARCHAR)", "CAST(ship_date AS VARCHAR)"),
                                    [("order_date", "order_date"), ("ship_date", "ship_date")])}) WHERE load_end_date IS NULL),
m AS (SELECT strftime(order_date, '%Y-%m') AS order_month, strftime(v.load_date, '%Y-%m') AS load_month,
    count(*) FILTER (before IS NULL) AS new_lines, count(before) AS corrections,
    coalesce(sum(v.sales) FILTER (before IS NULL), 0) AS from_new_lines, coalesce(sum(v.sales - before), 0) AS from_corrections
  FROM v JOIN ({LINK_ORDER_PRODUCT_WIDE}) USING (link_order_product_id) JOIN dates USING (hub_order_id) GROUP BY 1, 2)
SELECT *, sum(from_new_lines + from_corrections) OVER (PARTITION BY order_month ORDER BY load_month) AS total_sales FROM m
"""


def oracle_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "validate_narrow": VALIDATE_NARROW,
        "hub_customer": HUB_CUSTOMER,
        "hub_product": HUB_PRODUCT,
        "hub_order": HUB_ORDER,
        "link_order_customer": LINK_ORDER_CUSTOMER,
        "sat_customer": SAT_CUSTOMER,
        "sat_product": SAT_PRODUCT,
        "sat_order": SAT_ORDER,
        "sales_by_category": SALES_BY_CATEGORY,
        "category_order_counts": CATEGORY_ORDER_COUNTS,
        "vault_row_counts": VAULT_ROW_COUNTS,
        "audit_hash_collisions": AUDIT_HASH_COLLISIONS,
        "validate_wide": VALIDATE_WIDE,
        "hub_customer_wide": HUB_CUSTOMER_WIDE,
        "hub_product_wide": HUB_PRODUCT_WIDE,
        "hub_order_wide": HUB_ORDER_WIDE,
        "link_order_customer_wide": LINK_ORDER_CUSTOMER_WIDE,
        "link_order_product_wide": LINK_ORDER_PRODUCT_WIDE,
        "latest_order_lines": LATEST_ORDER_LINES,
        "monthly_sales_by_category": MONTHLY_SALES_BY_CATEGORY,
        "top_customers_by_sales": TOP_CUSTOMERS_BY_SALES,
        "audit_unique_key": AUDIT_UNIQUE_KEY,
        "late_rows_report": LATE_ROWS_REPORT,
        "sat_order_wide": SAT_ORDER_WIDE,
        "sat_customer_location": SAT_CUSTOMER_LOCATION,
        "sat_customer_wide": SAT_CUSTOMER_WIDE,
        "sat_customer_location_wide": SAT_CUSTOMER_LOCATION_WIDE,
        "sat_product_wide": SAT_PRODUCT_WIDE,
        "sat_order_product_wide": SAT_ORDER_PRODUCT_WIDE,
        "row_id_assign": ROW_ID_ASSIGN,
        "cast_measures": CAST_MEASURES,
        "link_order_product": LINK_ORDER_PRODUCT,
        "sat_order_product": SAT_ORDER_PRODUCT,
        "v_order_details": V_ORDER_DETAILS,
        "v_current_products": V_CURRENT_PRODUCTS,
        "key_staging": KEY_STAGING,
        "crm_customer_load": CRM_CUSTOMER_LOAD,
        "reconcile_customer_sources": RECONCILE_CUSTOMER_SOURCES,
        "catalog_product_load": CATALOG_PRODUCT_LOAD,
        "sat_scd2": SAT_SCD2,
        "hub_multi_source": HUB_MULTI_SOURCE,
        "audit_foreign_key": AUDIT_FOREIGN_KEY,
        "audit_primary_key": AUDIT_PRIMARY_KEY,
        "audit_order_customers": AUDIT_ORDER_CUSTOMERS,
        "stage_wide": STAGE_WIDE,
        "customer_moves_report": CUSTOMER_MOVES_REPORT,
        "ship_delay_by_mode": SHIP_DELAY_BY_MODE,
        "sat_as_of": SAT_AS_OF,
        "line_corrections_report": LINE_CORRECTIONS_REPORT,
        "sales_by_category_as_of": SALES_BY_CATEGORY_AS_OF,
        "sales_by_region_segment": SALES_BY_REGION_SEGMENT,
        "audit_sat_conflicts": AUDIT_SAT_CONFLICTS,
        "v_current_customers": V_CURRENT_CUSTOMERS,
        "v_current_orders": V_CURRENT_ORDERS,
        "customer_lookup": CUSTOMER_LOOKUP,
        "order_drilldown": ORDER_DRILLDOWN,
        "key_preview": KEY_PREVIEW,
        "reconcile_vault_to_staging": RECONCILE_VAULT_TO_STAGING,
        "audit_columns": AUDIT_COLUMNS,
        "vault_load_narrow": VAULT_LOAD_NARROW,
        "vault_load_wide": VAULT_LOAD_WIDE,
        "stage_narrow": STAGE_NARROW,
        "vault_reload_unchanged": VAULT_RELOAD_UNCHANGED,
        "customer_master_record": CUSTOMER_MASTER_RECORD,
        "customer_point_in_time": CUSTOMER_POINT_IN_TIME,
    }
