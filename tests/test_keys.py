"""Key, hash diff, measure and validation rules on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultkit.functions.keys import composite_hash_key, concat_hash_diff, hash_key, joined_key, zip_text
from vaultkit.functions.measures import typed_measures
from vaultkit.functions.validation import REASONS, with_reasons
from vaultkit.retail import NARROW_RULES, NARROW_SCHEMA, WIDE_RULES, WIDE_SCHEMA

# Hash vectors computed with Python's hashlib from the normalisation rule.
VECTORS = [
    ((None,), "3a7ac8a2092fc743e423336f473c7dac"),
    (("<null>",), "3a7ac8a2092fc743e423336f473c7dac"),
    (("",), "d41d8cd98f00b204e9800998ecf8427e"),
    (("   ",), "d41d8cd98f00b204e9800998ecf8427e"),
    (("abc",), "902fbdd2b1df0c4f70b4a5d23525e932"),
    ((" ABC ",), "902fbdd2b1df0c4f70b4a5d23525e932"),
    (("Furniture|Bookcases",), "355a17549530f5ea55a21d13701919cc"),
    (("Second Class|Henderson|42420",), "3646e661004a193ba97c50d6d880b974"),
]
COMPOSITE = [
    (("abc",), "902fbdd2b1df0c4f70b4a5d23525e932"),
    (("a", "b"), "6a0ec3e7677feabc05846510aa43662d"),
    (("b", "a"), "296c1a7cec84811d992be124b884b561"),
    (("a", None), "f539a076e67314b93d76c4d9ff74a56d"),
    (("a^^b", "c"), "5aad5d387d4f4c65fc20ae5c8cd83125"),
    (("a", "b^^c"), "5aad5d387d4f4c65fc20ae5c8cd83125"),
]


@pytest.mark.parametrize("parts,expected", VECTORS)
def test_hash_key_vectors(spark, parts, expected):
    df = spark.createDataFrame([parts], "a string")
    assert df.select(hash_key("a")).first()[0] == expected


@pytest.mark.parametrize("parts,expected", COMPOSITE)
def test_composite_hash_key_vectors(spark, parts, expected):
    cols = [f"c{i}" for i in range(len(parts))]
    df = spark.createDataFrame([parts], ", ".join(f"{c} string" for c in cols))
    assert df.select(composite_hash_key(*cols)).first()[0] == expected


def test_business_key_is_null_when_a_part_is_null_but_zip_is_spelled(spark):
    df = spark.createDataFrame([("Consumer", None, 42420), ("Consumer", "Henderson", None)],
                               "segment string, city string, postal_code int")
    rows = df.select(joined_key("|", "segment", "city", zip_text("postal_code")).alias("k")).collect()
    assert [r.k for r in rows] == [None, "Consumer|Henderson|NULL"]


def test_concat_hash_diff_has_no_delimiter(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("1", None)], "a string, b string")
    got = [r[0] for r in df.select(concat_hash_diff("a", "b")).collect()]
    assert got[0] == got[1]
    assert got[2] == "3a7ac8a2092fc743e423336f473c7dac"


def test_measures_round_half_away_from_zero_and_reject_non_plain_text(spark):
    rows = [("100.005", "2", "0", "10.005"), ("-20.125", " 3 ", "0.2", "-20.125"),
            ("1,234.50", "2.5", "1.5", "N/A"), ("  ", None, "12.5", "1e3"),
            ("99999999999999.99", "99999999999", "-0.1", "-1")]
    df = spark.createDataFrame(rows, "sales string, quantity string, discount string, profit string")
    got = [tuple(r) for r in df.select(*typed_measures()).collect()]
    assert got == [
        (Decimal("100.01"), 2, Decimal("0.0000"), Decimal("10.01")),
        (Decimal("-20.13"), 3, Decimal("0.2000"), Decimal("-20.13")),
        (None, None, Decimal("1.5000"), None),
        (None, None, None, None),
        (None, None, Decimal("-0.1000"), Decimal("-1.00")),
    ]


def _narrow_row(**over):
    base = dict(ship_mode="Second Class", segment="Consumer", country="United States", city="Henderson",
                state="Kentucky", postal_code=42420, region="South", category="Furniture",
                sub_category="Bookcases", sales="100.005", quantity="2", discount="0", profit="10.005",
                extract_ts=dt.datetime(2024, 1, 2, 2, 0))
    base.update(over)
    return tuple(base[f.name] for f in NARROW_SCHEMA.fields)


def test_narrow_validation_codes(spark):
    rows = [
        _narrow_row(),
        _narrow_row(segment=" consumer ", ship_mode="same day"),
        _narrow_row(city=None, quantity="2.5", discount="1.5"),
        _narrow_row(city="  ", quantity="0", discount="-0.1", sales="abc", profit="1.0 "),
        _narrow_row(country="USA", region="North", category="Food", quantity="-1"),
        _narrow_row(region=None, postal_code=None, sales=None, quantity=None, discount=None, profit=None),
        _narrow_row(discount="1.0000", quantity="007"),
        _narrow_row(discount="1.00001"),
    ]
    df = spark.createDataFrame(rows, NARROW_SCHEMA)
    got = [r[REASONS] for r in with_reasons(df, NARROW_RULES).collect()]
    assert got == [
        [],
        [],
        ["null:city", "range:discount", "type:quantity"],
        ["null:city", "range:discount", "range:quantity", "type:sales"],
        ["domain:category", "domain:country", "domain:region", "range:quantity"],
        [],
        [],
        ["range:discount"],
    ]


def test_wide_validation_adds_ids_postal_code_and_ship_date(spark):
    base = dict(row_id=1, order_id="SO-2024-1", order_date=dt.date(2024, 1, 1), ship_date=dt.date(2024, 1, 5),
                ship_mode="First Class", customer_id="CU-1", customer_name="A", segment="Corporate",
                country="United States", city="X", state="Y", postal_code="04446", region="East",
                product_id="P1-000001", product_name="N", category="Technology", sub_category="Phones",
                sales="1", quantity="1", discount="0", profit="0", extract_ts=dt.datetime(2024, 1, 2),
                received_at=dt.datetime(2024, 1, 2), record_source="erp")

    def row(**over):
        d = dict(base)
        d.update(over)
        return tuple(d[f.name] for f in WIDE_SCHEMA.fields)

    rows = [row(), row(postal_code=""), row(postal_code="4446"), row(customer_id=" ", product_id=None),
            row(order_date=None), row(ship_date=dt.date(2023, 12, 31)), row(postal_code=None)]
    got = [r[REASONS] for r in with_reasons(spark.createDataFrame(rows, WIDE_SCHEMA), WIDE_RULES).collect()]
    assert got == [[], ["type:postal_code"], ["type:postal_code"], ["null:customer_id", "null:product_id"],
                   ["null:order_date"], ["range:ship_date"], []]


def test_reasons_are_an_empty_array_not_null(spark):
    df = spark.createDataFrame([_narrow_row()], NARROW_SCHEMA)
    assert with_reasons(df, NARROW_RULES).select(F.size(REASONS)).first()[0] == 0


def test_number_shapes_match_their_regular_expressions(spark):
    """The number-shape checks accept exactly the plain forms, on many texts."""
    import itertools
    import re

    from vaultkit.functions.measures import (
        is_below_one_integer,
        is_five_digits,
        is_plain_decimal,
        is_plain_integer,
        is_unit_fraction,
    )

    alphabet = ["0", "1", "2", "9", ".", "-", "a", " "]
    texts = ["".join(p) for n in range(0, 5) for p in itertools.product(alphabet, repeat=n)]
    texts += ["00001", "1.0000", "1.00001", "0.999", "-0.0", "-0", "12345", "1234", "١٢", "1e5", "+1", "٣"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    t = F.col("t")
    got = df.select("t", is_plain_decimal(t).alias("d"), is_plain_integer(t).alias("i"),
                    is_below_one_integer(t).alias("b"), is_unit_fraction(t).alias("u"),
                    is_five_digits(t).alias("f")).collect()
    for r in got:
        s = r.t
        assert r.d == bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s)), s
        assert r.i == bool(re.fullmatch(r"-?[0-9]+", s)), s
        assert r.b == bool(re.fullmatch(r"-[0-9]+|0+", s)), s
        assert r.u == bool(re.fullmatch(r"-?0+(\.0+)?|0+\.[0-9]+|0*1(\.0+)?", s)), s
        assert r.f == bool(re.fullmatch(r"[0-9]{5}", s)), s
