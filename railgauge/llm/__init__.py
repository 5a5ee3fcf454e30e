"""Text preprocessing for LLM training: filtering, deduplication, decontamination, token counting and packing.

Operators take and return DataFrames. Unless documented otherwise, each returns every input row with its result
columns added. An input column with the same name as a result column is overwritten; no other names are reserved.
"""
