"""Precipitation models: feature engineering, training, forecasting and evaluation."""
