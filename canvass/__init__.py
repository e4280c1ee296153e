"""canvass: survey analytics and quiz scoring on Apache Spark.

The library turns raw survey submissions into a cleaned respondent table,
computes exact respondent-level distributions, crosstabs and cohort
comparisons, builds quiz question banks from group rates, and scores the
quiz app's answer log in batch or as a stream.  Every operator is a
function from DataFrame to DataFrame built on the public PySpark API.
"""

__version__ = "0.1.0"
