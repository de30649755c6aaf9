"""Preparing text for language-model training: filtering, de-duplication, packing and sharding.

Each module holds one operator. An operator takes DataFrames and column
names, adds or returns plain columns, and ignores any other column of its
input. The ``run_*`` function beside it applies the operator to the tables of
a folder.
"""
