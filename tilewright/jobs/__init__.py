"""Batch jobs run by the CLI that read input paths and write results."""
