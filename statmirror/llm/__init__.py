"""Prepare a text corpus for language-model training: score, deduplicate, mix and pack it.

Every operator takes a DataFrame with ``doc_id`` (integer) and ``text``, and reads the full text.
Unless its own docstring says otherwise:

- Null text is treated as empty, and empty input produces empty output.
- Each input row produces one output row, so duplicate rows get identical results.
- Rows that share a ``doc_id`` are never treated as duplicates of each other.
- A row with a null ``doc_id`` is scored as usual but excluded from fitting, and is never treated
  as a duplicate or as the original of one.
- Other columns are ignored, regardless of their names.

Multi-pass operators store their intermediate tables under ``spark.checkpoint.dir``.
"""
