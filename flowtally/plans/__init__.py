"""Whole jobs and reports, each a function of a SparkSession and paths."""
