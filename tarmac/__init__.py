"""tarmac: airline on-time analytics and arrival-delay modelling on Spark.

Every operator is a function from DataFrame to DataFrame (or to a small
report DataFrame), parameterised by column names, so the same building
blocks serve the training-table build, batch scoring and streaming scoring.
"""

__version__ = "0.1.0"
