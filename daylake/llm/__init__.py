"""Operators for preparing language-model training data.

Each module holds one operator with a general interface over DataFrames and,
at its end, a thin function of ``(spark, root)`` that applies it to the tables
in the folder ``root``.
"""
