"""Structured Streaming jobs that keep warehouse tables up to date.

Statements can arrive months late and must still be processed, so no job sets a watermark
and state never expires. Every ``start_*`` function takes ``every``: a trigger interval,
or None to process all available data and then stop. Checkpoints are stored in the
warehouse, so a restarted job resumes where it left off.
"""
