"""cartwise: purchase analytics and product recommendations as Spark jobs.

Every operator is a function from DataFrames to a DataFrame, so a whole
customer base is answered in one plan.  ``cartwise.plans.jobs`` wraps each
operator as a job that reads the shop tables from a folder.
"""

__version__ = "0.1.0"
