"""Digests that link a run to the exact data and artifacts it used."""
