"""Table loading, text and tab-separated file readers, and the text and Parquet sinks."""
