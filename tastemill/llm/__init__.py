"""Corpus preparation for LLM training: filtering, deduplication, tokenization and sharding.

These operators take a DataFrame and return it with result columns added. Input columns pass through
unchanged, unless one has the same name as a result column, in which case it is overwritten. The
source audit and the two search operators return DataFrames with their own schemas.
"""
