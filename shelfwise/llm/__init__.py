"""Operators that prepare text for language-model training.

Each operator takes a DataFrame and returns one. ``jobs`` holds the entry
points that run an operator over a folder of tables.
"""
