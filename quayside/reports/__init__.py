"""Read-only audits of uploads, chunks, the raw zone and the tables."""
