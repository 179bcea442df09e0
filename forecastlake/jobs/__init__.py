"""Batch jobs that write data: extraction, landing, loading, quarantine and table maintenance."""
