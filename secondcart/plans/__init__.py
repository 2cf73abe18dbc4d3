"""Predefined queries with default settings.

Each query takes a SparkSession and a folder of source tables, and returns a DataFrame. Intermediate
output goes to the application's scratch directory. For durable results, use the jobs, which accept
output folders.
"""
