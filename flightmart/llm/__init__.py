"""Operators that turn a raw corpus into training data for language models.

Input documents need ``doc_id`` (long) and ``text`` columns, plus ``lang`` and ``source`` for some
operators. Token ids are packed into binary values as 4-byte little-endian integers. Nothing else
in the library depends on this package.
"""
