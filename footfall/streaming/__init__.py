"""Structured Streaming jobs over a watched folder of log files and a live feed of lines.

Late data is never dropped, and results do not depend on arrival order, batching or restarts. Each
`start_*` function takes a stream and an output folder and returns the running query; restarting it
with the same folder resumes from its checkpoint.
"""
