"""Operators that prepare text corpora for language-model training.

Each module holds one operator on Spark DataFrames: chat formatting, personal
data, near duplicates, benchmark decontamination, language identification,
page text extraction, repeated lines, quality rules, sequence packing and
token counts. Nothing else in the library imports this package.
"""
