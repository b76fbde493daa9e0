"""Spark jobs for an online shop's catalog, carts, orders, accounts and traffic."""

__version__ = "0.1.0"
