"""Classification, anomaly detection and forecasting models for bank data."""
