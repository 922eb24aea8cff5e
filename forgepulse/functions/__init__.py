"""Column expressions for the feed's dates, file names, event kinds and JSON parsing."""
