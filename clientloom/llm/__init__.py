"""Text preprocessing for language model training: cleaning, deduplication, mixing and packing.

Each operator reads only its declared input columns, so extra columns never cause name collisions.
Nothing else in the library depends on this subpackage.
"""
