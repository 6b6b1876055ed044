"""Structured Streaming jobs.

Each job reads new files from one input and incrementally updates tables in ``output_dir``. By
default it processes all available data, stops, and returns the stored result. Given a trigger
interval in ``every`` (such as ``"1 minute"``), it keeps running. When restarted with the same
``output_dir``, it resumes without losing or duplicating input. No job uses a watermark, because
reports can arrive years late and must still be included.
"""
