"""Batch loads for the warehouse's dimension, fact and summary tables."""
