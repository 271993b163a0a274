"""Fitted models: the preprocessor, the provider classifiers and the success model."""
