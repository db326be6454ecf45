"""Operators for preparing language-model training data.

Each module holds one operator with a general interface and a ``run_<query>``
function that applies it to a folder of tables. Nothing outside this package
imports it.
"""
