"""Column functions: built-in Spark expressions where possible, Arrow UDFs for exact geometry.

* Built-in expressions: ``boxes``, ``finite``, ``hilbert``, ``scores`` and ``text``.
* Arrow UDFs, all prefixed with ``st_``: ``geometry``, ``predicates``, ``distance`` and ``overlay``.
  Each operates on the geometries in a single row. Spark handles filtering, joining and grouping
  the rows.
* Array helpers for the UDFs: ``batch``, ``ragged``, ``rings``, ``topology``, ``validity``, ``wkb``
  and ``wkt``.
"""
