"""Text corpus preparation for language model training.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column.
Reports read only the columns they need and define their own output schema; ``drop_...`` and
``keep_...`` filters return the input columns unchanged. Extra columns are therefore safe regardless
of name, and empty input always produces an empty result with the usual schema.
"""
