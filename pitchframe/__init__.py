"""pitchframe: football match feature, store and model jobs on PySpark.

Match events arrive as a keyed JSON log or as CSV history exports.  The
package decodes them, derives per-team records and running statistics,
keeps a feature history with a latest-value snapshot, builds leakage-free
training sets with point-in-time joins, and trains, scores, evaluates and
explains boosted-tree models.  Every job is a DataFrame plan; Python runs on
the workers only inside Arrow-batched pandas functions.
"""

__version__ = "0.1.0"
