"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from starwright.analytics.categories import learn_product_category
from starwright.analytics.customers import segment_customers
from starwright.analytics.sketches import (
    PERCENTILES,
    approx_active_customers,
    approx_heavy_keys,
    approx_invoice_quantiles,
)
from tests.support import query, rows, write_inputs


@pytest.fixture(params=["odd", "sf0.01"])
def source(request, odd_dir, data_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_dir / request.param)


def test_active_customer_estimates_are_within_five_percent(spark, source):
    exact = rows(query(source, "SELECT * FROM exact_active_customers").fetchall())
    for actual, expected in zip(
        rows(approx_active_customers(spark, source)), exact, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, source):
    invoice_sql = """SELECT year(min(sale_date)), sum(line_amount) AS gross FROM priced_sales
                  WHERE invoice IS NOT NULL GROUP BY invoice HAVING gross IS NOT NULL"""
    gross_by_year = defaultdict(list)
    for year, gross in rows(query(source, invoice_sql).fetchall()):
        gross_by_year[year].append(gross)
    actual = rows(approx_invoice_quantiles(spark, source))
    assert [row[:2] for row in actual] == [
        (year, percentile) for year in gross_by_year for percentile in PERCENTILES
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for year, percentile, count, gross in actual:
        assert count == len(gross_by_year[year]) and gross in gross_by_year[year]
        assert (
            bisect_left(gross_by_year[year], gross)
            <= (percentile + 0.5) / 100 * count + 1
        )
        assert (
            bisect_right(gross_by_year[year], gross)
            >= (percentile - 0.5) / 100 * count - 1
        )


def test_finds_all_heavy_keys_with_counts_within_tolerance(spark, source):
    [(total,)] = query(source, "SELECT count(*) FROM raw_sales").fetchall()
    exact = {
        row[:2]: row[2]
        for row in query(source, "SELECT * FROM exact_key_counts").fetchall()
    }
    actual = {row[:2]: row[2:] for row in rows(approx_heavy_keys(spark, source))}
    assert {key for key, count in exact.items() if count >= 0.01 * total} <= set(actual)
    for key, (estimate, total_rows) in actual.items():
        assert total_rows == total and exact[key] >= 0.005 * total
        assert abs(estimate - exact[key]) <= 0.0025 * total


def test_segments_have_lower_inertia_than_grouping_by_largest_share(spark, source):
    actual = rows(segment_customers(spark, source))
    expected = rows(query(source, "SELECT * FROM category_mixes").fetchall())
    shares = np.array([row[2:8] for row in actual])
    segments = np.array([row[8] for row in actual])
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert shares == pytest.approx(np.array([row[2:] for row in expected]))

    def compute_inertia(labels):
        return sum(
            shares[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    assert set(segments) <= set(range(6))
    assert compute_inertia(segments) < compute_inertia(shares.argmax(axis=1))
    assert rows(segment_customers(spark, source)) == actual


def test_category_model_meets_minimum_test_accuracy(spark, data_dir):
    actual = rows(learn_product_category(spark, str(data_dir / "sf0.1")))
    products = query(
        data_dir / "sf0.1",
        "SELECT DISTINCT product, detail, category FROM listed_products",
    )
    assert [row[:3] for row in actual] == rows(products.fetchall())
    is_correct = [
        label == predicted
        for _, _, label, split, predicted in actual
        if split == "test"
    ]
    assert len(is_correct) >= 50 and np.mean(is_correct) >= 0.7


def test_category_model_has_no_keyword_or_test_label_leakage(spark, tmp_path):
    def predict_categories(
        folder: str, details: dict[str, str]
    ) -> dict[str, str | None]:
        products = [(key, detail, "Keg") for key, detail in details.items()]
        predictions_df = learn_product_category(
            spark, write_inputs(tmp_path / folder, {"raw_products": products})
        )
        return dict(rows(predictions_df.select("product_id", "predicted_category")))

    train = {"P1": "Pale Beer", "P2": "Pale Cerveza", "P3": "Cherry Cola"}
    held_out = {
        "P5": "PALE Chocolate",
        "P10": "Mango Juice",
        "P7": "Cherry  Water",
        "P8": "",
    }
    assert predict_categories("untrained", held_out) == dict.fromkeys(held_out)
    actual = predict_categories("trained", {**train, **held_out})
    assert [actual[key] for key in held_out] == ["Beer", "Beer", "Cola", "Beer"]
