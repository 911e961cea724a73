"""Structured Streaming jobs that incrementally update tables as response files land.

Responses can be late, duplicated or out of order. Late data is never dropped, so there are no watermarks. Each
stream produces the same table as its batch job, regardless of micro-batch boundaries or restarts.
"""
