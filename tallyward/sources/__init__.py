"""Input readers (Parquet, CSV, delimited downloads, web pages, polygons) and output storage."""
