"""Batch jobs that read from directories or the store, apply the operators, and write the results.

A job that modifies the store does so in a single transaction. If it fails before committing, the
store and its outputs are unchanged, and the job is safe to retry.
"""
