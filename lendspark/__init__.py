"""lendspark: loan-portfolio risk reporting and code/query retrieval as Spark jobs.

``lendspark.jobs`` holds one ``(spark, data_dir)`` entry point per job;
``lendspark.plans`` holds the same work as functions of DataFrames.
"""

__version__ = "0.1.0"
