"""End-to-end jobs that read an input path or table and write the results."""
