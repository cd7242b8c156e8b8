"""Models trained on claims data: expected amounts, volume forecasts, provider segments and anomaly scores."""
