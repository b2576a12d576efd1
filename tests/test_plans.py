"""Tests for how often reports scan and shuffle sales data with broadcast joins disabled."""

import re

import pytest
from starwright.reports.discounts import allocate_invoice_discount
from tests.support import rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def executed_nodes(spark, job, source_dir: str) -> list[str]:
    """Run a job and return all of its plan node descriptions from Spark's SQL status store."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_list(status_store.executionsList())
        }

    previous_ids = get_execution_ids()
    rows(job(spark, source_dir))
    graphs = map(status_store.planGraph, get_execution_ids() - previous_ids)
    return [node.desc() for graph in graphs for node in as_list(graph.allNodes())]


def count_sales_scans(nodes: list[str]) -> int:
    return sum(node.startswith("FileScan") and "invoice_id#" in node for node in nodes)


def test_discount_allocation_joins_sales_to_prices_once(spark, small_dir):
    nodes = executed_nodes(spark, allocate_invoice_discount, small_dir)
    assert (
        sum(bool(re.match(r"\w+Join \[product_id.*_cell", node)) for node in nodes) == 1
    )
