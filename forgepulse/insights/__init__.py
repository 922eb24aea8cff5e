"""Exact analyses of repositories and users beyond the daily rollups."""
