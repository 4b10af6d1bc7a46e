"""Prediction and segmentation models trained on the event log."""
