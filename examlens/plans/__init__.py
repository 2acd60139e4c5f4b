"""End-to-end jobs: staging the scan, writing the fact tables, and the query jobs."""
