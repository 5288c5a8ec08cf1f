"""Lightweight predictive models that impute missing values in the shop's data."""
