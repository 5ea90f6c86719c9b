"""Web archives stored as seekable Zstandard bundles.

``records`` serialises pages to WARC records and parses them, ``seekable`` implements the container
format, and ``archive`` writes bundles, scans them and looks up records with Spark.
"""
