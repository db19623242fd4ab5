"""Structured Streaming jobs: land the clickstream and keep marts current as feeds arrive.

Every stream keeps its running state in Spark's state store, keyed so that
the state spreads over all partitions, and writes what changed in each
micro-batch to a keyed log (see :mod:`shopmarts.streaming.keyed_log`). The
current mart is a lazy read over that log. Progress lives in a checkpoint
folder, so a stopped stream restarts where its last committed batch ended.
"""
