"""shelfscope: Spark-native analytics for retail drink-outlet surveys and a consumer outlet app.

The library is a set of DataFrame -> DataFrame operators (``shelfscope.operators``), Column
expressions (``shelfscope.functions``), readers and writers (``shelfscope.sources``), composed
jobs that read a folder of Parquet tables (``shelfscope.plans``) and Structured Streaming
loaders (``shelfscope.streaming``).
"""

__version__ = "0.1.0"
