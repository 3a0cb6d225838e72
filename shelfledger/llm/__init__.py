"""Text preprocessing for language-model training: filtering, deduplication, mixing and encoding.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Reporting operators
ignore all other columns; filtering and sampling operators pass them through unchanged, regardless
of their names. The rest of the library does not depend on this package.
"""
