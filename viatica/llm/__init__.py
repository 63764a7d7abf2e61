"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns, and follow these conventions:

* Null text is treated as an empty string, and long text is never truncated.
* Every row is a separate document, even if its id is null or duplicated.
* Empty input produces empty output with the usual schema.
* Extra columns never cause conflicts. An operator either drops them or, if it passes input
  columns through, overwrites those with the same name as one of its output columns.

Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only reruns
that executor's tasks. Nothing else in the library depends on this package.
"""
