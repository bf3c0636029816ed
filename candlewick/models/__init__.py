"""Models trained on price bars: forecasting, risk clustering and anomaly scoring."""
