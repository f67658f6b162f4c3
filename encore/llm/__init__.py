"""Operators that prepare text for training language models, run as Spark jobs."""
