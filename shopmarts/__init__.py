"""shopmarts: an online shop's batch warehouse and finance reconciliation on Spark.

The package lands raw shop feeds, cleans and types them into staging tables,
builds a star schema (order fact, customer and product dimensions, lifetime
value and daily revenue marts), answers headline revenue questions, checks the
published tables against a declarative quality contract and reconciles the
finance order export with the payment export.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one plan per job; only the jobs in ``shopmarts.plans`` and the streams in
``shopmarts.streaming`` run actions and write tables.
"""

__version__ = "0.1.0"
