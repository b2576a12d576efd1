"""Tests for reports, audits and previews using small synthetic inputs and hand-computed results."""

from datetime import date
from decimal import Decimal
from starwright.previews import lines, members, values
from starwright.quality import checks
from starwright.reports import discounts
from tests.support import assert_same_rows, rows


def sale(
    sale_date: str, product: str, units: object, customer="C1", invoice="I1"
) -> tuple:
    return invoice, sale_date, customer, "E1", product, str(units), None


def test_allocated_cents_sum_to_discount_for_small_and_large_invoices(
    spark, business_with, monkeypatch
):
    monkeypatch.setattr(discounts, "_WINDOW_LINES", 3)
    input_dir = business_with(
        raw_prices=[(product, "2006-01-01", "0.05") for product in "ABCD"],
        raw_discounts=[("2007-01-01", "2007-01-01", "0.15", "10")],
        raw_sales=[
            sale("2007-01-01", product, 1, invoice=invoice)
            for invoice in ("AB", "ABC", "ABCD")
            for product in invoice
        ],
    )
    allocations = rows(discounts.allocate_invoice_discount(spark, input_dir))
    assert [(row[0], 100 * row[4], 100 * row[5]) for row in allocations] == [
        *(("ABC", 2, cents) for cents in (1, 0, 1)),
        *(("ABCD", 2, cents) for cents in (1, 0, 1, 0)),
    ]


def test_checks_distinguish_null_blank_padded_and_overlong_values(spark, business_with):
    input_dir = business_with(
        raw_prices=[
            ("P1", "2006-01-01", "1"),
            ("p1 ", "2006-1-1 9", "2"),
            (None, "2006-1-1", ""),
        ],
        raw_stock=[],
        raw_sales=[
            sale("2009-12-31", "p1 ", 2**31 - 1, invoice=f" {'é' * 50} "),
            sale("2010-01-01", " P1", 2**31, customer=None, invoice="x" * 51),
            sale("soon", "P1", " ", customer="  ", invoice=None),
        ],
    )
    assert rows(checks.check_unique_key(spark, input_dir)) == [
        ("price", "P1|2006-01-01", 2)
    ]
    assert rows(checks.check_foreign_key(spark, input_dir)) == [
        ("sales_customer", "", 1),
        ("sales_date", "2010-01-01", 1),
        ("sales_product", " P1", 1),
    ]
    type_results = rows(checks.check_raw_types(spark, input_dir))
    assert ("raw_sales", "quantity", 1, 1, 1, str(2**31)) in type_results
    contract_results = rows(checks.check_column_contract(spark, input_dir))
    assert ("raw_sales", "invoice_id", 50, 1, 1, 51) in contract_results


def test_missing_discount_defaults_to_zero_and_geo_key_to_minus_one(spark, small_dir):
    percents_df = lines.applied_discount_percents(spark, small_dir).select(
        "invoice_id", "best_percent"
    )
    assert rows(percents_df) == [("I1", 0), ("I2", 5), ("I3", 10), ("I4", 0)]
    geo_keys_df = members.customers_with_geo_keys(spark, small_dir).select(
        "customer_id", "customer_geo_key"
    )
    assert rows(geo_keys_df) == [("C1", 2), ("C2", -1), ("W1", 1)]


def test_calendar_ignores_out_of_range_dates_and_week_starts_on_sunday(
    spark, business_with
):
    input_dir = business_with(
        raw_sales=[sale("1900-01-01", "P1", 1), sale("2006-01-01", "P1", 1)]
    )
    days = rows(lines.sales_calendar(spark, input_dir))
    assert (len(days), days[0], days[-1]) == (
        2922,
        (date(2002, 1, 1), 0),
        (date(2009, 12, 31), 0),
    )
    assert [day for day, count in days if count] == [date(2006, 1, 1)]
    date_parts_df = values.sale_day_parts(spark, input_dir)
    assert rows(date_parts_df.select("year", "weekday")) == [(1900, 2), (2006, 1)]


def test_decimals_round_half_away_from_zero(spark, business_with):
    prices = [("P1", "2006-01-01", "-1.23455"), ("P1", "2006-01-01", "999.995")]
    input_dir = business_with(
        raw_sales=[sale("", "P1", " +7")], raw_prices=prices, raw_discounts=[]
    )
    expected = [
        (" +7", 1, 7, 7, 7),
        ("-1.23455", 1, None, Decimal("-1.2346"), Decimal("-1.23")),
        ("999.995", 1, None, Decimal("999.995"), None),
    ]
    assert_same_rows(values.parsed_numbers(spark, input_dir), expected)
