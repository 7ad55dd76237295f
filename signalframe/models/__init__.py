"""Models fitted per series or pooled across all series.

Least squares and naive Bayes are Spark expressions. Models that need an iterative solver, which MLlib cannot run once
per key, use NumPy on input that Spark has already reduced to a bounded size.
"""
