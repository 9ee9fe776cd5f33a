"""End-to-end batch jobs that read input files, persist results and are safe to rerun."""
