"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Unless documented otherwise, operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of
their names. See ``README.md`` in this directory for an overview.
"""
