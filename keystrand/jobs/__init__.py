"""End-to-end jobs. Sources and sinks are passed as arguments, so each job can run against live services or files.

``run_*`` functions block until the job completes. ``start_*`` functions return a running streaming query.
"""
