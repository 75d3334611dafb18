"""Batch jobs that update stored tables or publish files. Each is safe to rerun if interrupted."""
