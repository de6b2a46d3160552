"""giftlens: charity supporter, gift and campaign analytics on Apache Spark.

Every operator is a plain function from DataFrames to a DataFrame built with
Spark's DataFrame API, so Catalyst plans, prunes and pushes down the work.
The jobs in ``giftlens.plans`` read the raw CRM exports from a folder, run an
operator and, where the job's purpose is to store a table, write it.
"""

__version__ = "0.1.0"
