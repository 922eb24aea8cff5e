"""Declarative daily rollup definitions and the aggregations that compute them."""
