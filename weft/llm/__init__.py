"""Operators that prepare text for training language models, each a function from DataFrames to a DataFrame."""
