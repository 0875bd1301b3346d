"""Lightweight models fitted to order data, with training and inference on Spark."""
