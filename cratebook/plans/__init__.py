"""End-to-end batch jobs that read an input and persist the result."""
