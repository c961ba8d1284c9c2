"""Streaming jobs that update tables incrementally.

Devices can upload weeks late, so jobs use no watermarks and never drop late data. Results depend
only on which rows have arrived, not on arrival order, micro-batch boundaries or restarts.
"""
