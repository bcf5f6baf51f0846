"""Classifiers trained on hand-labelled rows and graph features."""
