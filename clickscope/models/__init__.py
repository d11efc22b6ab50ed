"""Fitted models: regressors, classifiers, segmentation, and their tuning."""
