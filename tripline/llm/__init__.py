"""Operators that turn a raw text corpus into training data for language models.

Operators read ``doc_id`` and ``text`` and ignore columns they do not reference, so extra columns
cannot cause name collisions. Scoring operators return one row per input row, even when
``doc_id`` is null or duplicated. Filtering operators preserve the input schema.
"""
