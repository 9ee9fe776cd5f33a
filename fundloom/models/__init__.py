"""Fitted models: clusters, classifiers, forecasts, index blends and anomaly scores."""
