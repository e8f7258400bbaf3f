"""Page view models: forecasting, clustering, classification and news event detection."""
