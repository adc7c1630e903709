"""Structured Streaming services.

Each service stores its checkpoint and tables in a ``state`` directory and resumes from it on
restart. None uses a watermark, so late messages are never dropped. ``interval`` is the micro-batch
trigger interval; if it is None, the service processes all available data and then stops.
"""
