"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with a bigint ``doc_id`` and a string ``text``.
Unless documented otherwise:

* Null text is treated as empty, and text of any length is processed without truncation.
* Every row is a document. A null ``doc_id`` is passed through, and repeated rows count as duplicates.
* Empty input produces an empty result with the same output schema.
* Other columns are never read. If they are passed through, output columns overwrite those with the same name.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""
