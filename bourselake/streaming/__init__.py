"""Structured Streaming jobs.

Each job provides a `StreamJob` subclass that can be started with any trigger, and a function with a batch
job's signature that processes all available input and returns the stored result.
"""
