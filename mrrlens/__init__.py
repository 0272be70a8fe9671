"""mrrlens: subscription revenue analytics on Apache Spark.

From a plan catalogue, customers, monthly recurring revenue (MRR) snapshots,
acquisition costs and a feed of late corrections, the library validates the
inputs, builds a star schema, classifies each customer's month-to-month revenue
movement and reports MRR bridges, retention, cohorts, plan mix and unit
economics. Every operator is a function from DataFrames to a lazy DataFrame,
built from Spark's own operators so that Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
