"""Test the physical plans that Spark generates for the core operators."""

import re

import pytest
from tillworks.operators.catalog import get_product_by_id
from tillworks.plans import cart_log, carts, catalog, traffic
from tillworks.sources.tables import read_table


@pytest.fixture
def source(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", plan_text, re.MULTILINE))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, source, plan):
    removal_plan = plan(carts.remove_cart_items(spark, source))
    assert "EqualTo(op,remove)" in removal_plan
    assert "struct<session_id:bigint,op:string,product_id:bigint>" in removal_plan
    retention_plan = plan(traffic.visitor_retention(spark, source))
    assert "struct<session_id:bigint,ts:timestamp>" in retention_plan


def test_recent_products_avoids_global_sort(spark, source, plan):
    recent_products_plan = plan(catalog.recent_products(spark, source))
    assert "TakeOrderedAndProject" in recent_products_plan
    assert count_shuffles(recent_products_plan) == 0
    assert "description" not in recent_products_plan


@pytest.mark.parametrize("job", [cart_log.replay_carts, cart_log.cart_size_history])
def test_typical_sessions_are_replayed_with_one_shuffle(spark, source, plan, job):
    assert count_shuffles(plan(job(spark, source))) == 1
