"""Streaming jobs for the customer change feed and purchase events.

Records can arrive weeks late or more than once, and none may be lost, so these jobs do not use
watermarks. Results are independent of arrival order, micro-batch boundaries and restarts. Each job
returns its output table after the stream terminates.
"""
