"""Operators that turn a document collection into training data.

Every operator takes and returns DataFrames, works on whole texts, and keeps
what it must remember between stages in the session's shared work folder.
``queries`` applies each of them to the ``documents`` table of a data folder.
"""
