"""Predefined pipelines that run on a recorded dataset.

Each plan takes a SparkSession and the dataset directory and returns a DataFrame. Streaming plans
replay the recording through a job, in a new directory under spark.checkpoint.dir, and return the
job's output. Plans that can be expressed in SQL have a reference query of the same name in `sql/`.
"""
