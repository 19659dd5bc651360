"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface on DataFrames.
:mod:`hierarchy_engine.llm.queries` applies them to a folder of tables.
"""
