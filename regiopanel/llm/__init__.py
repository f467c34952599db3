"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames: language identification, chat formatting,
token files, sequence packing, line, document, vector and passage deduplication, benchmark
decontamination and quality scoring. ``queries`` applies them to a folder of tables.
"""
