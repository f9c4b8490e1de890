"""End-to-end jobs, one per query, and the matrix builder."""
