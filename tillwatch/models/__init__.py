"""Fraud model training, storage and scoring."""
