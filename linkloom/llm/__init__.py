"""Preprocessing of crawled text for language model training.

Each operator has its own module, takes DataFrames and returns a DataFrame; `queries` applies the
operators to a corpus folder. Nothing else in the library imports this package, so the link
analytics run without it or its executor-side Python dependencies.
"""
