"""Reusable DataFrame operators shared by reports, analyses and jobs."""
