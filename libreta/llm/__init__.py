"""Corpus preparation for language-model training, as Spark jobs over a documents table.

Each module holds one operator with its own DataFrame interface: toxicity and quality
scoring, nearest-neighbour search, main-text extraction from web pages, near-duplicate
and repeated-passage removal, benchmark decontamination, language-model scoring,
byte-level BPE and personal-data detection. ``queries`` applies each one to a folder of
Parquet tables.

Python code runs inside tasks, on Arrow batches of rows that Spark has partitioned;
what goes through Spark's driver is bounded by a model's size, never by the corpus.
"""
