"""Operators that turn a crawl into training data: extraction, archiving, filtering, deduplication and tokenising.

They take DataFrames with the columns named in their docstrings and ignore any others. See README.md in this package.
"""
