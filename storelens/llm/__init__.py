"""Operators that turn a crawled text corpus into training data for language models.

Each operator is a function on DataFrames. `queries` applies them to the tables in an input directory.
The rest of the library does not depend on this package.
"""
