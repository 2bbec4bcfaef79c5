"""Conversion, retention and purchase metrics for registered students."""
