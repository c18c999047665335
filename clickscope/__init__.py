"""Click-log analytics and conversion scoring on Apache Spark.

The package turns ad-click logs into profiles, per-click features, boosted-tree
scores and blended submissions.  Every operator is a function from DataFrames to
DataFrames so that Catalyst sees one declarative plan per job.

Sub-packages:

* ``sources``   -- reading tables, landed CSV lines and score files; writers.
* ``functions`` -- column expressions (time parts, wall-clock parsing, hashing).
* ``operators`` -- reusable relational operators (group counts, ordinals,
  profiles, top-k, sketches, sampling, class weights, AUC, early stopping,
  blending).
* ``plans``     -- whole jobs composed from operators (features, training,
  tuning, blending, profiling).
* ``streaming`` -- Structured Streaming versions of ingestion, counting and
  scoring.
"""

__all__ = ["schemas", "session"]
