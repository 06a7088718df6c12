"""Segmentation analyses built on the general-purpose operators.

Inputs are prepared DataFrames. *Objects* are shape tables with ``line_id``, ``algo`` and
``case_id``; *regions*, *traces* and *marks* are manual annotation layers with their own ids.
"""
