"""Prediction, segmentation and recommendation models trained on the operational tables."""
