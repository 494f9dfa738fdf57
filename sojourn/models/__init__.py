"""Modelling jobs on issue history: forecasting, prediction, clustering, workflow discovery and duration shifts."""
