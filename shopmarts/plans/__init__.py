"""Jobs: land feeds, refresh the star schema, check it, reconcile exports.

Jobs run actions and write tables; the operators they call stay lazy.
"""
