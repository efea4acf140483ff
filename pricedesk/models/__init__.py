"""Fitted models: demand response, forecasts, classifiers, segments and price recommendations."""
