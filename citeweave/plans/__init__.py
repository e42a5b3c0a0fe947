"""End-to-end jobs: builds, exports and the per-table entry points."""
