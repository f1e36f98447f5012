"""Runnable jobs and reports over a folder of landed tables.

Each public function takes a SparkSession and the folder that holds the
tables (``attribute_lines.parquet``, ``page_views.parquet``...) and returns a
DataFrame; jobs that publish files write them under the session's shared
scratch folder and return what they wrote, read back.  Upper-case string
constants beside a job are DuckDB SQL stating the same result, used by the
tests as an independent check.
"""
