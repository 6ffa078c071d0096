"""Reports on a corpus: totals and distributions of files, bytes and pages."""
