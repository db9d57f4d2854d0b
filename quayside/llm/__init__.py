"""Operators that turn a table of documents into training data. Nothing else in the library depends on them.

A documents table has an integer ``doc_id`` and a string ``text``; lower IDs are treated as earlier. Extra columns may
have any name. Operators ignore them or pass them through unchanged, except that an output column overwrites an input
column of the same name. An empty input produces an empty output. Each operator documents how it handles nulls, empty
texts, ties and duplicate rows. Texts are always processed whole, so each text must fit in a single task's memory.
"""
