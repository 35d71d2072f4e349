"""Operators that prepare text for language-model training, each a function from DataFrames to a DataFrame."""
