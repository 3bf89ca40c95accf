"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general interface; ``queries`` applies
them to the corpus tables of a folder. Nothing else in the library imports
this subpackage.
"""
