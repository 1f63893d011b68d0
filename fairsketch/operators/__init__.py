"""Operators over DataFrames: clustering, fairness, frequencies, sketches and words."""
