"""Batch jobs that write output: the main build, extracts, validation, updates and exports."""
