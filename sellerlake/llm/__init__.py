"""Operators that turn a crawl of documents into training data.

Search over embeddings, toxicity scores, source mixing, sharding, license and
secret scans, near-duplicate classes, quality rules, sequence packing,
language labels, benchmark decontamination, phrase collocations and
importance resampling.  Each module holds one operator, its ``run_<name>`` entry
point over a data folder, and states how it treats nulls, empty texts, ties
and repeated rows.  No other part of the library imports this package.
"""
