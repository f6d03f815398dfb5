"""Preparing text corpora for language-model training: filters, scans, de-duplication, sharding, packing.

Every operator takes and returns DataFrames. Its ``*_job`` function applies it to a whole table and
returns one row per document (or per piece, or per pair) with the counts and digests that audits need.
"""
