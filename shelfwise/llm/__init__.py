"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of texts; ``queries`` applies them
to the ``documents`` and ``pages`` tables of a data folder."""
