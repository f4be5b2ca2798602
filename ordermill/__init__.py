"""Batch and streaming Spark jobs for a shop's order feed, its link board and their logs."""
