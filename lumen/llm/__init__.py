"""Operators that prepare text for language-model training.

Every operator takes DataFrames and column names, works on whole texts, and runs its
inner loops on Arrow batches inside Spark tasks (secret scans use SQL functions only).
"""
