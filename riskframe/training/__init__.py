"""Fit k-means models, linear SVMs and calibration curves, sharing data passes between fits."""
