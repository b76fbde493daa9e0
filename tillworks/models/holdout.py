"""Deterministic train/test split by id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEST_MODULUS = 5


def is_test(id_column: str) -> Column:
    """Return true for ids in the test set. The assignment is stable across runs."""
    return F.col(id_column) % _TEST_MODULUS == 0


def split_name(id_column: str) -> Column:
    """Return the name of each id's split: 'test' or 'train'."""
    return F.when(is_test(id_column), "test").otherwise("train")
