"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Each operator takes and returns a DataFrame. ``jobs`` applies them to a data directory. Nothing
else in the library depends on this package.
"""
