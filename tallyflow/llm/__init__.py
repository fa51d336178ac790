"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Each operator is a module of DataFrame transformations; ``jobs`` applies them to the corpus tables.
Nothing else in the library depends on this package.
"""
