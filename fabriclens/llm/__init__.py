"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames and a thin function of
``(spark, root)`` that applies it to the tables of a data folder. Words are
runs of characters other than the six ASCII white-space characters, unless a
module says otherwise.
"""
