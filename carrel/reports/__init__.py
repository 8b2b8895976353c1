"""Predefined warehouse queries: reports, OLAP views, pivots and dashboards."""
