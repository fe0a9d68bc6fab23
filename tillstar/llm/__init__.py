"""Operators that turn a document corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library imports this
package, which additionally requires PyArrow, pandas, tokenizers, xxhash and zstandard on every executor.
"""
