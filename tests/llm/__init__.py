"""Tests for the corpus operators. All texts, chat turns and ratings here are synthetic."""
