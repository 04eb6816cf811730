"""Operators that prepare text for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- each input row is returned once with the operator's columns added, replacing input columns of the same name;
- null text is treated as empty, and texts are never truncated;
- rows are identified by content rather than ``doc_id``, so null and duplicate ids are safe;
- empty input produces an empty result with the usual schema.

Nothing outside this package depends on it.
"""
