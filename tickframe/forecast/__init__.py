"""Gradient-boosted forecasting of the next bar's close price."""
