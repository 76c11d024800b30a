"""``pyspark.ml`` estimators for use with pipelines, parameter grids and model persistence.

Each estimator is fitted on one row per user-movie pair. The fitted model keeps its state in
DataFrames rather than driver memory and scores any rows without retraining. It preserves the input
columns and handles unseen IDs.
"""
