"""Batch jobs that modify stored tables. Rerunning a failed job never loses or duplicates rows."""
