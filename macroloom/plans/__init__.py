"""Batch jobs, grouped by domain.

A job is a function that takes a SparkSession and a data directory. It only reads inputs, calls the
DataFrame transformations in its module, which hold the business logic, and writes any outputs.
Most jobs have a companion ``.sql`` file with a reference query that the tests compare against.
"""
