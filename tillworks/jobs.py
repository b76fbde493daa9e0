"""Registry of jobs by name, built from the job modules' public ``(spark, source)`` functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.plans import (
    access,
    accounts,
    baskets,
    cart_log,
    carts,
    catalog,
    estimates,
    feeds,
    learning,
    listings,
    loading,
    orders,
    traffic,
)
from tillworks.streaming import accounts as live_accounts
from tillworks.streaming import carts as live_carts
from tillworks.streaming import feeds as live_feeds
from tillworks.streaming import traffic as live_traffic

_MODULES = [
    loading,
    catalog,
    feeds,
    listings,
    carts,
    cart_log,
    orders,
    accounts,
    access,
    traffic,
]
_MODULES += [
    baskets,
    estimates,
    learning,
    live_carts,
    live_accounts,
    live_feeds,
    live_traffic,
]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: func
    for module in _MODULES
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
}
