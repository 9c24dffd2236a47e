"""Preparation of text for training language models: scans for licences,
secrets and toxicity, removal of repeated text at every grain, benchmark
decontamination, nearest neighbours over embeddings and tokenisation.

Operators take DataFrames with an id column and a text (or vector) column and
ignore all other columns. A function of ``(spark, tables_dir)`` beside each
operator applies it to the whole ``documents`` (or ``embeddings``) table.
"""
