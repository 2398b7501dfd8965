"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
null text is treated as empty, each input row produces one output row, other columns pass through,
and an output column replaces an input column of the same name.
"""
