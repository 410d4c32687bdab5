"""shoplens: an online shop's analytics as PySpark DataFrame jobs.

``shoplens.plans`` holds the jobs (each takes a SparkSession and the folder of
the shop's tables), ``shoplens.operators`` the DataFrame building blocks,
``shoplens.streaming`` the continuous pipeline, ``shoplens.sources`` the table
schemas and writers, and ``shoplens.functions`` the column helpers.
"""
