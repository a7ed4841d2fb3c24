"""Models trained on historical data: propensities, forecasts, segments, recommendations and targets."""
