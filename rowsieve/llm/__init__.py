"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Operators take a DataFrame of documents and the names of its id and text columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Each input row produces one output row, even if its id is null or duplicated. Empty input produces empty output.
- Reports contain the id and the operator's output columns. Filters return only the input columns. Additional input
  columns therefore never collide with an operator's columns, regardless of their names.
"""
