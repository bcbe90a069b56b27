"""Text corpus preprocessing for language model training: filtering, deduplication, mixing, packing and token files."""
