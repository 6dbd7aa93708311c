"""The retail sales warehouse: feed schemas, validation rules and the two models.

* The **narrow** model loads a 13-column staging feed with no ids.  Its keys
  are made up from attributes: a "customer" is a segment in a place, a
  "product" is a category and sub-category, an "order" a ship mode in a city.
* The **wide** model loads the order-line feed, which carries real line,
  order, customer and product ids and is extracted nightly, so it keeps the
  full attribute history of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultkit.functions.keys import (
    composite_hash_key,
    concat_hash_diff,
    delimited_hash_diff,
    hash_key,
    iso_date_text,
    joined_key,
    zip_text,
)
from vaultkit.functions.measures import typed_measures
from vaultkit.functions.validation import Rules
from vaultkit.model import Hub, Link, Model, Satellite

S = T.StringType()

# The 13 staging columns of the narrow feed, in declared order.
NARROW_COLUMNS = [
    "ship_mode", "segment", "country", "city", "state", "postal_code", "region",
    "category", "sub_category", "sales", "quantity", "discount", "profit",
]

NARROW_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "postal_code" else S) for c in NARROW_COLUMNS]
    + [T.StructField("extract_ts", T.TimestampNTZType())]
)

WIDE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", S),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", S),
    T.StructField("customer_id", S),
    T.StructField("customer_name", S),
    T.StructField("segment", S),
    T.StructField("country", S),
    T.StructField("city", S),
    T.StructField("state", S),
    T.StructField("postal_code", S),
    T.StructField("region", S),
    T.StructField("product_id", S),
    T.StructField("product_name", S),
    T.StructField("category", S),
    T.StructField("sub_category", S),
    T.StructField("sales", S),
    T.StructField("quantity", S),
    T.StructField("discount", S),
    T.StructField("profit", S),
    T.StructField("extract_ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("record_source", S),
])

CUSTOMER_UPDATES_SCHEMA = T.StructType([
    T.StructField("customer_id", S),
    T.StructField("customer_name", S),
    T.StructField("segment", S),
    T.StructField("country", S),
    T.StructField("city", S),
    T.StructField("state", S),
    T.StructField("postal_code", S),
    T.StructField("region", S),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("record_source", S),
])

PRODUCT_UPDATES_SCHEMA = T.StructType([
    T.StructField("product_id", S),
    T.StructField("product_name", S),
    T.StructField("category", S),
    T.StructField("sub_category", S),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("record_source", S),
])

# Documented value domains of the feed, compared without regard to case.
DOMAINS = {
    "ship_mode": ("Standard Class", "Second Class", "First Class", "Same Day"),
    "segment": ("Consumer", "Corporate", "Home Office"),
    "country": ("United States",),
    "region": ("West", "East", "Central", "South"),
    "category": ("Furniture", "Office Supplies", "Technology"),
}

NARROW_KEY_PARTS = ("ship_mode", "segment", "country", "city", "state", "category", "sub_category")

NARROW_RULES = Rules(
    required=NARROW_KEY_PARTS,
    domains=DOMAINS,
    decimals=("sales", "profit"),
    integers=("quantity",),
    positive_integers=("quantity",),
    fractions=("discount",),
)

WIDE_RULES = Rules(
    required=NARROW_KEY_PARTS + ("customer_id", "product_id", "order_date"),
    domains=DOMAINS,
    decimals=("sales", "profit"),
    integers=("quantity",),
    positive_integers=("quantity",),
    fractions=("discount",),
    five_digit=("postal_code",),
    ordered_dates=(("order_date", "ship_date"),),
)

# Declared text limits (characters) of the vault columns.
COLUMN_LIMITS = {
    "customer_name": 255, "segment": 50, "country": 100, "region": 50, "state": 50,
    "city": 100, "postal_code": 20, "product_name": 500, "category": 100,
    "sub_category": 100, "ship_mode": 50, "record_source": 50,
}

_DECIMAL_TYPES = {"sales": "decimal(15,2)", "quantity": "int", "discount": "decimal(5,4)", "profit": "decimal(15,2)"}


def _hubs(customer_limit: int) -> tuple[Hub, ...]:
    return (
        Hub("hub_customer", "hub_customer_id", "customer_id", "bk_customer", customer_limit),
        Hub("hub_product", "hub_product_id", "product_id", "bk_product", 100),
        Hub("hub_order", "hub_order_id", "order_id", "bk_order", 50),
    )


NARROW_MODEL = Model(
    name="narrow",
    hubs=_hubs(255),
    links=(
        Link("link_order_customer", "link_order_customer_id", ("hub_order_id", "hub_customer_id"),
             stored_order=("hub_customer_id", "hub_order_id")),
        Link("link_order_product", "link_order_product_id", ("hub_order_id", "hub_product_id"),
             extra=("row_id",), per_row=True),
    ),
    satellites=(
        Satellite("sat_customer", "hub_customer", "hub_customer_id", "hd_customer",
                  (("customer_name", "segment"), ("segment", "segment"))),
        Satellite("sat_customer_location", "hub_customer", "hub_customer_id", "hd_location",
                  (("country", "country"), ("region", "region"), ("state", "state"),
                   ("city", "city"), ("postal_code", "zip_value"))),
        Satellite("sat_product", "hub_product", "hub_product_id", "hd_product",
                  (("product_name", "sub_category"), ("category", "category"),
                   ("sub_category", "sub_category")), order_by=("category", "sub_category")),
        Satellite("sat_order", "hub_order", "hub_order_id", "hd_order", (("ship_mode", "ship_mode"),)),
        Satellite("sat_order_product", "link_order_product", "link_order_product_id", "hd_line",
                  (("sales", "t_sales"), ("quantity", "t_quantity"), ("discount", "t_discount"),
                   ("profit", "t_profit")), types=_DECIMAL_TYPES),
    ),
    max_lengths=COLUMN_LIMITS,
)


def _wide_hubs(customer_limit: int) -> tuple[Hub, ...]:
    return (
        Hub("hub_customer_wide", "hub_customer_id", "customer_id", "customer_id", customer_limit),
        Hub("hub_product_wide", "hub_product_id", "product_id", "product_id", 100),
        Hub("hub_order_wide", "hub_order_id", "order_id", "order_id", 50),
    )


def wide_model(customer_limit: int = 255) -> Model:
    return Model(
        name="wide",
        hubs=_wide_hubs(customer_limit),
        links=(
            Link("link_order_customer_wide", "link_order_customer_id", ("hub_order_id", "hub_customer_id"),
                 stored_order=("hub_customer_id", "hub_order_id")),
            Link("link_order_product_wide", "link_order_product_id", ("hub_order_id", "hub_product_id"),
                 extra=("row_id",)),
        ),
        satellites=(
            Satellite("sat_customer_wide", "hub_customer_wide", "hub_customer_id", "hd_customer",
                      (("customer_name", "customer_name"), ("segment", "segment"))),
            Satellite("sat_customer_location_wide", "hub_customer_wide", "hub_customer_id", "hd_location",
                      (("country", "country"), ("region", "region"), ("state", "state"),
                       ("city", "city"), ("postal_code", "postal_code"))),
            Satellite("sat_product_wide", "hub_product_wide", "hub_product_id", "hd_product",
                      (("product_name", "product_name"), ("category", "category"),
                       ("sub_category", "sub_category"))),
            Satellite("sat_order_wide", "hub_order_wide", "hub_order_id", "hd_order", (("ship_mode", "ship_mode"),)),
            Satellite("sat_order_product_wide", "link_order_product_wide", "row_id", "hd_line",
                      (("sales", "t_sales"), ("quantity", "t_quantity"), ("discount", "t_discount"),
                       ("profit", "t_profit")), types=_DECIMAL_TYPES),
        ),
        max_lengths=COLUMN_LIMITS,
    )


WIDE_MODEL = wide_model()

# Satellite added to an existing wide vault: order and ship dates per order.
ORDER_DATES_SATELLITE = Satellite(
    "sat_order_dates", "hub_order_wide", "hub_order_id", "hd_order_dates",
    (("order_date", "order_date"), ("ship_date", "ship_date")),
)


def key_narrow(staged: DataFrame) -> DataFrame:
    """Add business keys, hash keys, the order-customer link key and hash diffs."""
    c = F.col
    zip_ = zip_text("postal_code")
    bk_customer = joined_key("|", "segment", "country", "city", "state", zip_)
    bk_product = joined_key("|", "category", "sub_category")
    bk_order = joined_key("|", "ship_mode", "city", zip_)
    return (
        staged.withColumns({"bk_customer": bk_customer, "bk_product": bk_product, "bk_order": bk_order})
        .withColumns({
            "hub_customer_id": hash_key("bk_customer"),
            "hub_product_id": hash_key("bk_product"),
            "hub_order_id": hash_key("bk_order"),
        })
        .withColumns({
            "link_order_customer_id": composite_hash_key("hub_order_id", "hub_customer_id"),
            "hd_customer": hash_key("segment"),
            "hd_location": concat_hash_diff("country", "region", "state", "city", zip_),
            "hd_product": concat_hash_diff("category", "sub_category"),
            "hd_order": hash_key("ship_mode"),
            "hd_line": concat_hash_diff("sales", "quantity", "discount", "profit"),
        })
        .withColumn("zip_value", c("postal_code").cast("string"))
    )


def narrow_line_columns(keyed_numbered: DataFrame) -> DataFrame:
    """Add the line link key and typed measures to numbered, keyed narrow rows."""
    t = typed_measures()
    return keyed_numbered.withColumns({
        "link_order_product_id": composite_hash_key("hub_order_id", "hub_product_id", F.col("row_id").cast("string")),
        "t_sales": t[0], "t_quantity": t[1], "t_discount": t[2], "t_profit": t[3],
    })


def key_wide(lines: DataFrame) -> DataFrame:
    """Add hash keys, link keys, hash diffs and typed measures to order-line rows."""
    t = typed_measures()
    return (
        lines.withColumns({
            "hub_customer_id": hash_key("customer_id"),
            "hub_product_id": hash_key("product_id"),
            "hub_order_id": hash_key("order_id"),
        })
        .withColumns({
            "link_order_customer_id": composite_hash_key("hub_order_id", "hub_customer_id"),
            "link_order_product_id": composite_hash_key("hub_order_id", "hub_product_id",
                                                        F.col("row_id").cast("string")),
            "hd_customer": delimited_hash_diff("customer_name", "segment"),
            "hd_location": delimited_hash_diff("country", "region", "state", "city", "postal_code"),
            "hd_product": delimited_hash_diff("product_name", "category", "sub_category"),
            "hd_order": hash_key("ship_mode"),
            "hd_line": delimited_hash_diff("sales", "quantity", "discount", "profit"),
            "hd_order_dates": delimited_hash_diff(iso_date_text("order_date"), iso_date_text("ship_date")),
            "t_sales": t[0], "t_quantity": t[1], "t_discount": t[2], "t_profit": t[3],
        })
    )
