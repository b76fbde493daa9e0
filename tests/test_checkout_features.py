"""Tests for early-session features, including their independence from partitioning."""

import math

import pytest

from tests.support import make_df, product, request, settings, values
from tillworks.models import checkout
from tillworks.operators.catalog import with_product
from tillworks.operators.joins import ROWS_PER_TASK_CONF


def test_price_lookup_joins_only_distinct_products_of_sessions_meeting_min_length(
    spark, monkeypatch
):
    product_ids_by_session = {
        1: ["1", None, "2", "1", "9", "3"],
        2: [None] * 5,
        3: ["3"] * 4,
    }
    requests = [
        request(
            10 * session_id + n,
            id and {"page": "product", "id": id},
            session_id=session_id,
        )
        for session_id, ids in product_ids_by_session.items()
        for n, id in enumerate(ids)
    ]
    products = [product(1, "10"), product(2, "20"), product(3, "30")]
    joined_keys = []

    def with_product_spy(df, *args):
        joined_keys.extend(values(df, "session_id", "product_id"))
        return with_product(df, *args)

    monkeypatch.setattr(checkout, "with_product", with_product_spy)
    input_dfs = make_df(spark, "requests", requests), make_df(
        spark, "products", products
    )
    features = values(
        checkout.build_early_session_features(*input_dfs), "features", by="session_id"
    )
    assert [row[-1] for row in features] == pytest.approx([math.log1p(20), 0])
    assert joined_keys == [(1, 1), (1, 2), (1, 9)]


def test_features_are_unchanged_with_small_partitions(spark, sliced):
    view_args = ({"page": "product", "id": "1"},)
    order_args = ({"page": "cart"}, {"placeorder": ""})
    requests = [
        request(
            seq,
            *(view_args if seq % 7 else order_args),
            session_id=seq % 400 if seq < 2_400 else -1,
        )
        for seq in range(2_700)
    ]
    input_dfs = make_df(spark, "requests", requests + requests[::5]), make_df(
        spark, "products", [product(1)]
    )
    columns = "session_id", "label", "features"
    with settings(spark, {ROWS_PER_TASK_CONF: "120"}):
        actual = values(checkout.build_early_session_features(*input_dfs), *columns)
    expected_labels = [
        (-1, True),
        *((session_id, (session_id + 2_000) % 7 == 0) for session_id in range(400)),
    ]
    assert [row[:2] for row in actual] == expected_labels
    assert actual == values(checkout.build_early_session_features(*input_dfs), *columns)
