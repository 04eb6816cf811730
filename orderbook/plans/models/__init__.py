"""Modelling jobs: risk scoring, classification, segmentation, forecasting and anomaly detection."""
