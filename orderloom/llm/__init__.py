"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

The rest of the library doesn't depend on this package. Unless documented otherwise, each document
operator

- requires a ``text`` column, plus an integer ``doc_id`` for cross-document operations;
- returns one row per input row, so duplicate rows are preserved and get the same result, and
  empty input produces an empty result with the usual schema;
- passes all other columns through, but overwrites any that share a name with an output column;
- processes every text without truncation, using memory proportional to the longest one;
- defines "earlier" by ascending ``doc_id``, nulls last.
"""
