"""Append-only writers. Existing data is superseded, never deleted or overwritten."""
