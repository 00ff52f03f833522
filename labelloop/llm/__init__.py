"""Spark jobs that prepare text for language-model training.

Archives, sharding, benchmark decontamination, near-copy joins, chat
formatting, secret and personal-data scans, quality rules, tokenization and
main-text extraction.  Each module takes DataFrames and returns DataFrames.
"""
