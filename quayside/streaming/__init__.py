"""Recurring loads as Structured Streaming queries.

Each trigger reads only the files that arrived since the last one; progress
lives in the query's checkpoint, so a stopped or crashed load resumes where it
left off.  Run once on demand with ``availableNow`` or on a schedule with a
processing-time trigger.
"""
