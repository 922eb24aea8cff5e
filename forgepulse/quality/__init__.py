"""Data quality audits of the feed: rejected rows, missing or late data, and schema drift."""
