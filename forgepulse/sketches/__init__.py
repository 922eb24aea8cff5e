"""Fast approximate queries over a large archive using compact, mergeable sketches."""
