"""Operators that prepare text, page, chat and vector data for model training.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of a folder.
"""
