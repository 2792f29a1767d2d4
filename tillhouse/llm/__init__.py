"""Text corpus preparation for language model training: filtering, deduplication, scoring, tokenization and search.

Every operator takes DataFrames and column names. Operators that add columns to documents preserve all rows and all
other columns, and overwrite any existing column with the same name. Character offsets are zero-based and ``end`` is
exclusive. Nothing else in the library depends on this package.
"""
