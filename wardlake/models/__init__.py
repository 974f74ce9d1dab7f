"""Prediction and forecasting models for planning. Each is trained on data before a cutoff and tested on later data."""
