"""Preparation of text corpora for language-model training.

Operators take and return DataFrames; ``jobs`` holds one ready-made query per
operator over the tables of a data folder.
"""
