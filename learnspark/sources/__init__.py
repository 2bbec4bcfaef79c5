"""Read and write tables, files and small documents on any Hadoop-compatible file system."""
