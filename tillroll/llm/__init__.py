"""Preparation of training text: quality rules, de-duplication, language, tokens, personal data and web archives.

Each operator is a function from DataFrames to a DataFrame with plain column
names as parameters. ``queries`` applies them to the stored tables.
"""
