"""Daily rollups and analytics over the hourly event archive of a code-hosting site."""

__version__ = "0.1.0"
