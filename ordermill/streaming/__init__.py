"""Structured Streaming jobs.

Each job takes its input streams and a `Schedule`, and returns its running queries for
`await_queries`. All jobs resume from their checkpoints, and their results are independent of
micro-batch boundaries and batch retries.
"""
