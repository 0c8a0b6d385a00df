"""LLM training data preparation: document filtering, deduplication and tokenisation.

The rest of the library does not depend on this package. Unless documented otherwise, every operator

- reads ``doc_id`` and ``text`` and ignores all other columns, regardless of their names;
- treats null text as empty and never truncates long text;
- processes rows independently, so duplicate rows and rows with a null ``doc_id`` are handled like any other;
- returns an empty DataFrame with the usual output schema for empty input.
"""
