"""Batch jobs that read tables, apply the models and write the results.

Every job is safe to rerun, including after an interruption. Most return the row count of each table written.
"""
