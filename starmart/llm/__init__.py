"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and runs on Spark's executors;
``jobs`` holds ready-to-run functions of (session, folder of input tables).
"""
