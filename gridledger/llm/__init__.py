"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents (``doc_id``, ``text``), pages or conversations. They only
read their documented columns, so other columns can have any name. Reports define their own output
schema; filters preserve the input schema. ``queries`` applies each operator to a directory of
tables. Nothing else in the library depends on this package.
"""
