"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

A documents table has an integer `doc_id` and a string `text`. Unless an operator documents otherwise:

- null text is treated as empty, and texts are never truncated;
- each input row produces one output row, even if it is a duplicate or has no `doc_id`; empty input gives empty output;
- other columns pass through, except that an output column overwrites an input column with the same name.

Nothing else in the library depends on this package.
"""
