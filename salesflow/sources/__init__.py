"""Readers and writers: project tables, CSV folders, the published table and audit tables."""
