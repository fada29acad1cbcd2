"""Operators that prepare text corpora for training language models.

Documents are DataFrames with `doc_id` and `text` columns. Unless documented otherwise, an operator returns one row per
input row, including duplicates, passes other columns through, and overwrites any that share a name with an output
column. Null text is treated as an empty string, invalid UTF-8 is decoded as U+FFFD, and empty input gives empty output.
"""
