"""Operators that prepare text corpora for training language models. Nothing else in Skerry imports them."""
