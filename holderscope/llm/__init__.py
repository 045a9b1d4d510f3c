"""Text corpus preparation for language-model training: cleaning, deduplication, mixing, packing.

The rest of the library does not depend on this package.
"""
