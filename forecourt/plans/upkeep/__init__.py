"""Table maintenance and publishing of reports and datasets."""
