"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with the columns ``doc_id`` (bigint) and ``text``. Unless documented otherwise:

* null text is treated as empty, and texts are never truncated;
* ``doc_id`` may be null or duplicated, and per-document results have one row per input row;
* other columns are ignored regardless of name, and filters pass them through unchanged;
* empty input produces an empty result with the usual schema.

Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only reruns its
in-flight tasks. ``queries`` applies each operator to the ``documents`` table in a data directory.
"""
