"""Text-corpus operators: token files, packing, deduplication, filtering and search.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of tables.
"""
