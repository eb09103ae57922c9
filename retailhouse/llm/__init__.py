"""Preparing text for language-model training: extraction, quality, duplicates, privacy, mixing and packing.

Each module holds one operator.  An operator takes the columns it names and
ignores all others, so extra columns never clash with its own.  A missing
text counts as an empty one.
"""
