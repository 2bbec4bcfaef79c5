"""Retrieval-augmented question answering for courses, with citation auditing."""
