"""Operators that prepare text, pages, conversations and vectors as training data.

Each module holds one operator with its own general interface and the job that applies it to a
folder of tables. Nothing else in the library depends on this subpackage.
"""
