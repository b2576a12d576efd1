"""Tests for column-level parsing and cleaning functions."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starwright.functions import dates, measures, numbers, text
from starwright.functions.rules import classify
from starwright.model.products import STANDARD_RULES
from tests.support import rows, setting, table

JAN_5 = date(2002, 1, 5)


def read_price(column):
    return numbers.read_decimal(column, measures.PRICE)


# For each parser: valid inputs with their expected values, and synthetic inputs it must reject.
PARSER_CASES = {
    numbers.read_integer: (
        {" +12 ": 12, "-0": 0, "007": 7, "-2147483648": -(2**31)},
        ["12.7", "12.", "1,000", "2147483648", "1e2", "\t1", "1\n", "- 1", "+", "١"],
    ),
    read_price: (
        {
            " 2.5 ": Decimal("2.5"),
            "+.5": Decimal("0.5"),
            "3.": Decimal(3),
            "1.00005": Decimal("1.0001"),
            "-1.00005": Decimal("-1.0001"),
            "0." + "0" * 4 + "4" + "9" * 50: Decimal(0),
            "0" * 50 + "1": Decimal(1),
        },
        ["1,25", "$2.10", "1e2", ".", "1.2.3", "NaN", "99999999.99995", "9" * 50],
    ),
    dates.read_iso_day: (
        {
            "2002-01-05": JAN_5,
            " 2002-1-5 25:61 whatever": JAN_5,
            "1582-10-10": date(1582, 10, 10),
        },
        [
            "2002-02-30",
            "2002-01",
            "2002",
            "2002-01-05T10:00",
            "02-01-05",
            "0000-01-01",
            "2002-1-5\t",
        ],
    ),
    dates.read_us_day: (
        {
            "01/05/2002": JAN_5,
            " 1/5/2002 11:59:00 p.m.": JAN_5,
            "2/29/2004": date(2004, 2, 29),
        },
        ["02/30/2002", "13/01/2002", "1/5/02", "37261", "2002-01-05", "001/5/2002"],
    ),
    dates.read_any_day: (
        {"2002-1-5": JAN_5, "1/5/2002": JAN_5, "20020105 00:00": JAN_5},
        ["n/a", "20020230", "2002015", "5.1.2002"],
    ),
    dates.read_serial_day: (
        {
            "37261": JAN_5,
            " 37261.99 ": JAN_5,
            "3.7261E4": JAN_5,
            "-0.9": date(1899, 12, 30),
        },
        [
            "DATE",
            "$",
            "NaN",
            "Infinity",
            "01/05/2002",
            "99999999999",
            "2147483647",
            "37261d",
        ],
    ),
    dates.read_us_moment: (
        {
            "1/5/2002 12:00:01 a.m.": "2002-01-05 00:00:01",
            "1/5/2002 12:00:01 P.M. ": "2002-01-05 12:00:01",
            "1/5/2002 11:59:00 p.m.": "2002-01-05 23:59:00",
            "1/5/2002 13:00:00 p.m.": "2002-01-05 00:00:00",
            "1/5/2002  01:00:00 p.m.": "2002-01-05 00:00:00",
            "1/5/2002": "2002-01-05 00:00:00",
            "3/8/2009 02:30:00 a.m.": "2009-03-08 02:30:00",
        },
        ["2/30/2002 01:00:00 p.m."],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_parser_accepts_valid_input_and_returns_null_otherwise(spark, reader, ansi):
    valid_cases, invalid_inputs = PARSER_CASES[reader]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, None, "", "  "])}
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        input_df = table(spark, "text string", zip(expected))
        assert dict(rows(input_df.select("text", reader("text")))) == expected


def test_text_cleaning_trims_only_spaces_and_counts_code_points(spark):
    input_df = table(spark, "v string", [(" p1 ",), ("\té😀x\t ",), (" ",), (None,)])
    cleaned_df = input_df.select(
        text.clean_text("v", 3),
        text.normalize_id("v"),
        text.initial("v"),
        text.is_not_blank("v"),
    )
    assert set(rows(cleaned_df)) == {
        ("p1", " P1", "P", True),
        ("\té😀", "\tÉ😀X\t", "\t", True),
        ("", "", "", False),
        (None, None, None, None),
    }


def test_date_keys_round_trip_and_age_increments_on_birthday(spark):
    days = [date(2000, 2, 28), date(2009, 2, 28), date(2009, 3, 1), date(2012, 2, 29)]
    key = dates.date_key("day")
    actual_df = table(spark, "day date", zip(days)).select(
        dates.date_from_key(key),
        key,
        dates.is_weekend("day"),
        dates.age_on("day", lit(date(2000, 2, 29))),
    )
    assert rows(actual_df) == [
        (days[0], 20000228, False, -1),
        (days[1], 20090228, True, 8),
        (days[2], 20090301, True, 9),
        (days[3], 20120229, False, 12),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.decimals(min_value=-(10**15), max_value=10**15, places=4),
            st.decimals(min_value="-999.99", max_value="999.99", places=2),
        ),
        min_size=20,
    )
)
def test_discount_and_net_are_each_rounded_once(spark, invoices):
    invoices += [(Decimal("1.9999"), Decimal("0.25")), (Decimal("100.10"), Decimal(5))]
    gross, percent = col("gross"), col("rate")
    amounts_df = table(
        spark, "gross decimal(38,4), rate decimal(5,2)", invoices
    ).select(
        measures.discount_amount(gross, percent), measures.net_amount(gross, percent)
    )
    exact = [
        (total * rate / 100, total - total * rate / 100) for total, rate in invoices
    ]
    cent = Decimal("0.01")
    assert rows(amounts_df) == rows(
        [value.quantize(cent, ROUND_HALF_UP) for value in pair] for pair in exact
    )


def test_classify_uses_first_matching_rule(spark):
    words_df = table(spark, "word string", [("AB",), ("b",), ("c",), (None,)])
    labels_df = words_df.select(
        "word", classify("word", {"first": ["a%"], "second": ["x", "%b"]}, "other")
    )
    assert dict(rows(labels_df)) == {
        "AB": "first",
        "b": "second",
        "c": "other",
        None: "other",
    }


def test_standard_package_rules_preserve_known_quirks(spark):
    expected = [
        ("1 Liter", "Botella 1L", "Botella", Decimal(1)),
        ("1.5 L", "Botella 1L", "Botella", Decimal(1)),
        ("250 ml", "Botella 2L", "Botella", Decimal(2)),
        ("670 cm3", "Botella 670cm3", "Botella", Decimal("0.67")),
        ("330 cm3 can", "Lata 330cm3", "Lata", Decimal("0.33")),
        ("Lata 330 cc", "Lata 330cm3", "Botella", Decimal("0.33")),
        ("500 CC CAN", "Lata 500cm3", "Lata", Decimal("0.5")),
        (" Keg ", "Keg", "No Especificado", Decimal(0)),
        (None, None, "No Especificado", Decimal(0)),
    ]
    derived = STANDARD_RULES.attributes()
    packages_df = table(spark, "package string", [row[:1] for row in expected])
    actual_df = packages_df.select(
        "package",
        derived["presentation"],
        derived["container"],
        derived["capacity_litres"],
    )
    assert rows(actual_df) == rows(expected)


def test_standard_detail_rules_preserve_known_quirks(spark):
    expected = [
        ("Chocolate", "Cola", False),
        ("Cerveza LIGHT", "Beer", True),
        ("Juice Soda Zero", "Soda", True),
        ("red bull", "Energy Drinks", False),
        ("Water", "Otros", False),
    ]
    derived = STANDARD_RULES.attributes()
    df = table(spark, "detail string", [row[:1] for row in expected])
    assert rows(df.select("detail", derived["category"], derived["is_diet"])) == rows(
        expected
    )
