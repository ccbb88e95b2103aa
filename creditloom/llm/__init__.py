"""Text corpus preparation for language models: filtering, deduplication, tokenization, packing and archiving.

Nothing else in the library depends on this subpackage. Unless documented otherwise, its operators
treat null text as empty, preserve duplicate rows, return empty output for empty input, and
overwrite input columns that have the same name as an output column.
"""
