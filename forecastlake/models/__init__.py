"""Models trained on historical forecasts."""
