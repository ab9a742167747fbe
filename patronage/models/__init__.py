"""Learners, cross-validation, hyperparameter search, and the stacked and blended loyalty models."""
