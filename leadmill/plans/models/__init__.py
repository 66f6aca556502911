"""Spark ML training and scoring jobs.

The train/test split is time-based to mirror production use: models are trained on older rows and
evaluated on newer ones. Each job saves its scores and model and reports holdout metrics.
"""
