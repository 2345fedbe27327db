"""End-to-end jobs: read the tables of a data folder and run an analysis."""
