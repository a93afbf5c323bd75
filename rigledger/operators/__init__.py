"""DataFrame building blocks and reports."""
