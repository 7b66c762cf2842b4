"""Structured Streaming jobs that keep results current as log files arrive.

Each job runs ``foreachBatch`` with its checkpoint under a caller-chosen
folder. Every micro-batch writes into a folder named after its batch id,
overwriting it when a batch is replayed after a failure, so a restart from
the checkpoint neither loses nor repeats input.
"""
