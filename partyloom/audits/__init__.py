"""Data quality checks to run on an export and its party master before releasing an extract."""
