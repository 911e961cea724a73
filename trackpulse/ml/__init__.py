"""Forecasting, classification and segmentation models, trained and scored on the cluster with Spark ML."""
