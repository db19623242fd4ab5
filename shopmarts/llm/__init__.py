"""Preparing text corpora for training language models.

Each module holds one operator over plain DataFrames; ``over_folder`` applies
them with production parameters to the tables of a folder. Nothing else in the
library imports this subpackage.
"""
