"""Analytical queries over page views, each returning a DataFrame."""
