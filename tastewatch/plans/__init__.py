"""Batch jobs that compose operators and write the results to tables under an output directory."""
