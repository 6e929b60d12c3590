"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames: near-duplicate removal, quality
rules, chat formatting, sharding, line deduplication, personal-data spans,
page text extraction, benchmark decontamination, subword sampling, toxicity
scoring, dataset manifests, token files and embedding whitening. ``jobs``
applies them to a folder of tables.
"""
