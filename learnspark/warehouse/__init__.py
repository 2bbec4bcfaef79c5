"""The star schema: its tables, loaders, constraint checks and reports."""
