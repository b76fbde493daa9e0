"""Tests for running jobs from the command line."""

from decimal import Decimal

import pytest

from tests.support import cart_line, product, request, values, write_part
from tillworks import cli
from tillworks.jobs import JOBS
from tillworks.sources.snapshots import open_snapshot, list_published_versions


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_keyword_arguments_are_exposed_as_cli_options(spark, shop, target):
    source = shop(shipping_choices=[{"session_id": 1, "ship": True}])
    cli.main(["cart_totals", source, target, "--shipping-fee", "4.95"])
    assert values(open_snapshot(spark, target).read("cart_totals"), "total") == [
        Decimal("4.95")
    ]


def test_report_is_printed_or_published_under_job_name(spark, shop, target, capsys):
    source = shop(products=[product(1)], saved_carts=[cart_line(1, 1, 3)])
    cli.main(["cart_lines", source])
    assert "Product 1" in capsys.readouterr().out
    cli.main(["cart_lines", source, target])
    assert values(open_snapshot(spark, target).read("cart_lines"), "line_total") == [30]


def test_streaming_job_respects_files_per_batch_option(spark, shop, target):
    source = shop(requests=[request(1)])
    write_part(source, "requests", [request(2)], part=1)
    cli.main(["stream_visits", source, target, "--files-per-batch", "1"])
    assert list_published_versions(spark, target) == [1, 2]
