"""Hourly energy and weather analytics on Spark: curation, features, forecasting and dashboard tables."""
