"""Tests for row-level rules: parsing, rounding, status flags, type casting and lookups."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook import Status
from ratebook.functions.codes import fill_nulls, translate_codes
from ratebook.functions.prices import format_four_decimals, to_price
from ratebook.functions.text import parse_file_date
from ratebook.operators.batches import flag_lines
from ratebook.operators.constraints import ColumnRule, enforce_schema
from ratebook.operators.lookups import strict_lookup
from ratebook.operators.price_files import parse_lines
from ratebook.operators.repricing import update_draft_prices
from ratebook.toolkit.combine import append_rows
from tests.support.compare import assert_same_rows, frame


def test_parse_lines_returns_typed_values_or_first_reject_reason(spark):
    # Synthetic lines, most of them deliberately corrupted.
    valid_lines = {
        "a;b;1.23455\r": ("a", "b", Decimal("1.2346")),
        '"a;""x""";" b ";" -0.00005 "': ('a;"x"', " b ", Decimal("-0.0001")),
        "a;b; ": ("a", "b", None),
        f"a;b;{'0' * 60}7.{'0' * 60}1": ("a", "b", Decimal(7)),
        f"{'𝔸' * 128};b;999999.99994": ("𝔸" * 128, "b", Decimal("999999.9999")),
    }
    invalid_lines = {
        "a;b;1;2": "malformed",
        'a"b;c;1': "malformed",
        '"' + '""' * 100_000: "malformed",
        '"";b;x': "missing_key",
        f"{'a' * 129};b;x": "too_long",
        "a;b;1e3": "bad_price",
        "a;b;1\n": "bad_price",
        "a;b;٣": "bad_price",
        "a;b;999999.99995": "overflow",
        f"a;b;{'9' * 50}": "overflow",
    }
    lines_df = frame(
        spark,
        "raw_line string",
        [(line,) for line in [*valid_lines, *invalid_lines, None, "", "\r"]],
    )
    expected = [(line, *values, None) for line, values in valid_lines.items()]
    expected += [
        (line, None, None, None, reason) for line, reason in invalid_lines.items()
    ]
    assert_same_rows(parse_lines(lines_df), expected)


def test_parse_file_date_requires_valid_date_suffix(spark):
    expected_dates = {
        "x_20240229.csv": datetime(2024, 2, 29),
        "x_20250229.csv": None,
        "x_20250101.CSV": None,
        "x_20250101.csv.bak": None,
        "x20250101.csv": None,
    }
    names_df = frame(spark, "file_name string", [(name,) for name in expected_dates])
    assert_same_rows(
        names_df.select("file_name", parse_file_date()), expected_dates.items()
    )


def test_doubles_round_by_shortest_decimal_representation(spark):
    expected = [
        (1.00005, Decimal("1.0001"), "1.0001"),
        (-0.00015, Decimal("-0.0002"), "-0.0002"),
        (1e-9, Decimal(0), "0.0000"),
        (1e7, None, "10000000.0000"),
        (1e40, None, f"1{'0' * 40}.0000"),
        (None, None, None),
    ]
    df = frame(spark, "v double", expected)
    value_col = F.col("v")
    assert_same_rows(
        df.select(value_col, to_price(value_col), format_four_decimals(value_col)),
        expected,
    )


def test_translate_codes_and_fill_nulls_replace_nulls(spark):
    df = frame(spark, "code int, spare int", [(1, 7), (2, 8), (None, 9)])
    translated_df = df.select(
        translate_codes(F.col("code"), {1: "one", None: "none"}, "other")
    )
    assert_same_rows(translated_df, [("one",), ("other",), ("none",)])
    assert_same_rows(fill_nulls(df, {"code": F.col("spare")}), [(1, 7), (2, 8), (9, 9)])


@pytest.mark.parametrize(
    ("flag", "statuses"),
    [
        (Status.UNMAPPED, [10, 10, 10]),
        (Status.BACKDATED, [20, 20, 40]),
        (Status.DRAFT_DIFFERS, [30, 2, 40]),
    ],
)
def test_flag_lines_overwrites_only_lower_priority_statuses(spark, flag, statuses):
    schema = "batch_id long, service string, destination string, status int"
    lines_df = frame(
        spark, schema, [(1, "a", "b", None), (1, "a", "b", 2), (1, "a", "b", 40)]
    )
    other_batch_df = frame(spark, schema, [(2, "a", "b", None)])
    flagged_df = flag_lines(lines_df.union(other_batch_df), lines_df, flag).select(
        "batch_id", "status"
    )
    assert_same_rows(flagged_df, [(2, None), *((1, status) for status in statuses)])


def test_enforce_schema_casts_valid_rows_and_quarantines_invalid_rows(spark):
    rows = [
        ("ab", "1.5"),
        ("ab", ""),
        ("abc", "1"),
        ("", "1"),
        ("ab", "1e9"),
        ("ab", "x"),
    ]
    target_schema = StructType.fromDDL("name string, price decimal(10,4)")
    raw_df = frame(spark, "name string, price string", rows)
    result = enforce_schema(raw_df, target_schema, {"name": ColumnRule(max_length=2)})
    assert_same_rows(result.conforming, [("ab", Decimal("1.5")), ("ab", None)])
    assert_same_rows(result.set_aside.drop("problems"), rows[2:])
    expected = [
        ("price", "emptied", "", 1),
        ("name", "too_long", "abc", 1),
        ("name", "missing", "", 1),
        ("price", "wrong_type", "1e9", 1),
        ("price", "wrong_type", "x", 1),
    ]
    assert_same_rows(result.violations, expected)


def test_strict_lookup_reports_ambiguous_key(spark):
    df = frame(spark, "code string", [("once",), ("twice",), ("never",), (None,)])
    lookup_df = frame(
        spark, "code string, id long", [("once", 1), ("twice", 2), ("twice", 3)]
    )
    lenient_df = strict_lookup(df, lookup_df, ["code"], "id", strict=False)
    expected = [("once", 1, 1), ("twice", 2, None), ("never", 0, None), (None, 0, None)]
    assert_same_rows(lenient_df, expected)
    with pytest.raises(Exception, match="Ambiguous lookup key: twice"):
        strict_lookup(df, lookup_df, ["code"], "id").count()


def test_update_draft_prices_does_not_insert_or_delete_params(spark):
    key_ddl = "element_id long, slot int, tier int"
    params_df = frame(
        spark, f"{key_ddl}, param_value double", [(1, 4, n, 0.5) for n in (1, 2, 3)]
    )
    update_rows = [(1, 4, 1, 7, 0.75), (1, 4, 2, 7, None), (2, 4, 1, 7, 9.0)]
    updates_df = frame(
        spark, f"{key_ddl}, batch_id long, new_value double", update_rows
    )
    merged_df = update_draft_prices(params_df, updates_df).select(params_df.columns)
    assert_same_rows(merged_df, [(1, 4, 1, 0.75), (1, 4, 2, None), (1, 4, 3, 0.5)])


def test_append_rows_matches_columns_by_name(spark):
    target_df = frame(spark, "a int, b int", [(1, 2)])
    assert_same_rows(
        append_rows(target_df, frame(spark, "b int", [(3,)])), [(1, 2), (None, 3)]
    )
    with pytest.raises(ValueError, match="no column c"):
        append_rows(target_df, frame(spark, "c int", [(3,)]))
