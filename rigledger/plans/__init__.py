"""End-to-end jobs: read stored tables or exported files, compute, write."""
