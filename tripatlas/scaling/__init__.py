"""Joins and ordered aggregations that stay parallel under key skew."""
