"""Models trained on event data: recommendations, segments, forecasts and abuse scores."""
