"""Training-data operators: tokenizing, deduplication, filtering, scoring and formatting of text.

Each operator module works on any DataFrame with a text column; ``jobs`` holds
the queries that apply them to a folder of tables. Nothing outside this
subpackage imports it.
"""
