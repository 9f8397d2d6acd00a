"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, they take a DataFrame with a bigint `doc_id` and a string `text`, and ignore all other
columns regardless of name. The rest of the library does not depend on this package.
"""
