"""End-to-end jobs: check arguments, read, compute, write results and reports."""
