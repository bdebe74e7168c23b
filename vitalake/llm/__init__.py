"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with `doc_id` and `text`, and ignores columns it doesn't use,
regardless of their names. It returns one row per input row, with `doc_id` and `text_hash` as the
first columns; `documents` applies these results to the input. Null text is treated as an empty
string, long texts are never truncated, and an empty input produces an empty result.
"""
