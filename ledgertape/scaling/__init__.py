"""Skew-resistant joins, sorts and aggregations that keep work distributed across the cluster despite hot keys."""
