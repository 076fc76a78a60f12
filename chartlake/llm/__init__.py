"""Preparation of text corpora for language-model training, as Spark jobs over ``documents``.

Modules: quality rules, near and exact duplicate removal, benchmark decontamination, credential
scans, ratings, token files, packing and sharding. Each module holds its operator (a function of
DataFrames) and the query that applies it to the stored tables.
"""
