"""Batch jobs and reports, with one package per domain.

In each package, ``queries`` contains the entry points, which take a SparkSession and a folder of input tables.
The other modules implement the logic as functions that operate on DataFrames or on a warehouse.
"""
