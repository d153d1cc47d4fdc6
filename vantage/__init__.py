"""Trending-video analytics and digit classification as PySpark DataFrame jobs.

``vantage.plans`` holds one function per query, taking ``(spark, tables_dir)``;
``vantage.operators`` the DataFrame operators they are built from;
``vantage.sources`` readers, validators and sinks; ``vantage.functions`` column
expressions; ``vantage.streaming`` the streaming jobs.
"""
