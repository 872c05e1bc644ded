"""Operators that turn raw web documents into a training corpus.

Each module holds one operator as functions on DataFrames; :mod:`jobs` applies
them to the tables of a data folder.
"""
