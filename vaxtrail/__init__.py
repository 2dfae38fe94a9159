"""Analytics for national immunisation programme data, written for Spark.

The package loads the programme's raw tables, repairs and validates them,
and answers questions about staffing, batch movements, stock, dose
coverage, side-effect rates and contact tracing.  Every analysis is a
function that takes a Spark session and a folder of tables and returns a
lazy DataFrame.
"""

__version__ = "0.1.0"
