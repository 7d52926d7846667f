"""Batch jobs, from downloading files to repairing the target table.

Each job processes any number of feeds and days in a single run and takes its output locations as arguments.
"""
