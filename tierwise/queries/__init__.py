"""Named queries: each takes a SparkSession and an extracts directory, and returns a DataFrame.

Queries supply concrete dates and parameters to the library, and those that write tables use a
temporary warehouse. ``sql/`` holds reference SQL implementations of most of them for the tests.
"""
