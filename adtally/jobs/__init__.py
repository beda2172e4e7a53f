"""Batch jobs that write output: loads, the verification report, recovery and exports."""
