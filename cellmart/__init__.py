"""A subscriber data warehouse for mobile carriers, built on PySpark.

Jobs are functions that take ``(spark, data_dir, ...)`` and return a DataFrame. They are grouped by
purpose: ``loads``, ``warehouse``, ``quality``, ``analytics``, ``features``, ``models``
and ``streaming``, with multi-step pipelines in ``plans``. They share the column expressions in
``functions``, the DataFrame operators in ``operators`` and the readers and writers in ``sources``.
"""
