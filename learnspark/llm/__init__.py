"""Text preprocessing for language model training: filtering, deduplication, token counting, mixing and packing."""
