"""Chunking, tagging and embedding of course transcripts."""
