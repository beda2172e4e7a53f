"""Trial runs: execute a job against sandbox copies of the tables it modifies.

A trial reads the given tables, writes only under the session's shared scratch directory, and
returns the job's output or a run summary. Use one to preview a job's effect on live data.
"""
