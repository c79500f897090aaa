"""Text corpus preparation for LLM training: filtering, deduplication, mixing, packing and export.

Nothing else in the library imports this package. It requires tokenizers, sentencepiece and xxhash.
"""
