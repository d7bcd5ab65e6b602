"""Structured Streaming jobs that incrementally update feature tables as plays arrive.

Plays have no event time and may arrive arbitrarily late, so no watermarks are used and no records are
dropped. Each job produces the same final table regardless of arrival order or micro-batch boundaries.
"""
