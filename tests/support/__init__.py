"""Test data and naive reference implementations that are independent of the library."""
