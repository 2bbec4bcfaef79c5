"""End-to-end batch jobs that take input and output locations and are safe to rerun."""
