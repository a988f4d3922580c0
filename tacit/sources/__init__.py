"""Readers for logs, tables and result files, and versioned storage for job outputs."""
