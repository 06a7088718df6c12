"""Tests for the jobs that read and write files."""
