"""Functions that build published tables from household DataFrames, whether newly joined, stored or read from raw files."""
