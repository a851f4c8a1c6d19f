"""Runnable jobs: ingest, report suites, exports, and one entry point per dataset."""
