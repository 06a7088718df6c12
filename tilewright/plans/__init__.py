"""Study queries. Each takes a SparkSession and the input table folder and returns a DataFrame.

The queries apply the library to the study's tables, algorithms and thresholds. Any stored output
is written to a new folder under ``spark.checkpoint.dir``; call the jobs directly to set the path.
"""

# The study's algorithms: a baseline, and the old and new versions of an edge detector.
BASIN = "basin-v1"
EDGE_V1 = "edge-v1"
EDGE_V2 = "edge-v2"
