"""Reference implementations that compute expected query results row by row in plain Python.

A function named after a query returns its expected rows. Where the output can vary, such as WKT
formatting or an approximate value, ``check_<query>`` asserts its invariants instead.
"""
