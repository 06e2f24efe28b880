"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Each operator reads only its
documented columns. If it passes other columns through, its output columns overwrite any with the
same name. Empty input produces an empty result.
"""
