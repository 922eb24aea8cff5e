"""Dashboard metrics: totals, rankings and the daily trend."""
