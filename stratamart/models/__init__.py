"""Forecasting, scoring and recommendation models trained on orders."""
