"""Classifiers, the experiment harness and saved model bundles."""
