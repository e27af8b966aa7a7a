"""Reusable DataFrame operators: joins, aggregates, ranks, set logic, statistics."""
