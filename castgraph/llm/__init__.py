"""Prepare a text corpus for language-model training: extract, filter, deduplicate, tokenise.

Operators take and return DataFrames. They read only the columns they name, so other columns never
collide with their output. Unless documented otherwise, null text is treated as empty, text is never
truncated, duplicate rows each produce their own result, and empty input produces empty output.
"""
