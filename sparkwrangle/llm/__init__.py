"""Operators that prepare a text corpus for language-model training. Nothing else in the library depends on them.

They take DataFrames with an integer ``doc_id`` column and a ``text`` column, and follow these conventions:

- Null text is treated as empty. Texts are never truncated, so a task's memory usage scales with its longest text.
- ``doc_id`` may be null or duplicated. Every input row gets its own result, and nulls sort last when ids break a tie.
- Other columns are excluded from intermediate tables, so their names can't collide. Filters pass them through as is.
- An empty input produces an empty result with the usual schema.
"""
