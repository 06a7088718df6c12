"""General-purpose spatial DataFrame transformations.

Most take ``keys`` or ``on``: the columns that identify a coordinate plane, such as ``case_id``.
All planes are processed in one query plan, and no operator needs a whole plane in one task.

Operators collect input statistics before planning, so they read their input more than once. Pass
stored or materialized DataFrames rather than ones that parse text on every read.
"""
