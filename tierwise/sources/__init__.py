"""ERP extract readers and warehouse table storage."""
