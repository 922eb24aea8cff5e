"""Batch jobs that fetch the archive, publish the rollups and keep them up to date."""
