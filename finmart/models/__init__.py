"""Forecasting, risk scoring and segmentation models trained on the fact tables."""
