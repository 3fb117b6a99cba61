"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Those that
return the documents pass extra columns through, with output columns overwriting input columns of
the same name. All other operators ignore extra columns. Empty input produces empty output.

Nothing else in the library depends on this package.
"""
