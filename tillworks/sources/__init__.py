"""Readers for the shop's tables and writers for publishing results."""
