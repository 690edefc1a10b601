"""Models trained on the tables: loss risk, forecasts, segments, recommendations and categories."""
