"""Forecasting, regression, classification and segmentation models trained and applied on Spark."""
