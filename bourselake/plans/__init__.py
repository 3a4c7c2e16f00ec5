"""Batch jobs. Each takes a SparkSession and the source table directory, and returns its result.

Jobs that write data also take an `output_dir`. Rerunning with the same directory resumes from the data
stored there. If it is omitted, they write to a new scratch directory that lasts for the application's lifetime.
"""
