"""Readers that parse text, binary values and documents into validated shape tables."""
