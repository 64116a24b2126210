"""Writers for report exports."""

from shoplytics.sinks.exports import csv_lines, data_files, read_lines_numbered, write_csv_report, write_parquet_report

__all__ = ["csv_lines", "data_files", "read_lines_numbered", "write_csv_report", "write_parquet_report"]
