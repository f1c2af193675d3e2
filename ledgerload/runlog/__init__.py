"""Run logging and health metrics for the nightly jobs."""
