"""Fitted models and their forecasts."""
