"""foldwise: cleaning, profiling, splitting, fitting and scoring tabular classifiers on Spark.

Every operator takes and returns Spark DataFrames.  Statistics that are learned from
data (fences, medians, means, trees, model weights) are small, fitted objects that can
be applied to other tables, so training statistics never leak from test rows.
"""

__version__ = "0.1.0"
