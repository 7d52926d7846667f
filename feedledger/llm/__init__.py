"""Text corpus preparation for language-model training: filtering, deduplication, masking, scoring and tokenization.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its own
docstring says otherwise, it returns one row per input row with additional columns, and:

- null text is treated as empty, and long texts are never truncated;
- a null ``doc_id`` is treated as a regular id, and duplicate rows get identical results;
- output columns overwrite input columns of the same name, and all other columns pass through;
- empty input produces an empty DataFrame with the same output schema.
"""
