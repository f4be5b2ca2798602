"""Batch jobs that apply operators and write the results to topics and tables.

Jobs that write tables take a `batch_id`, which must be unique to each input batch. Rerunning a job
with the same ID overwrites that batch's table output and leaves a file-based topic unchanged.
Kafka topics receive duplicate messages.
"""
