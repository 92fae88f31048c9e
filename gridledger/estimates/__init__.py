"""Approximate and predictive analytics: sketches, forecasts and machine learning models."""
