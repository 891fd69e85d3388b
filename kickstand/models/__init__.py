"""Forecasting and what-if models trained on the fact tables."""
