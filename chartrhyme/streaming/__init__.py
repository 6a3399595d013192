"""Structured Streaming jobs. Each reads a `Feed`, stores its output and checkpoint in one folder,
and resumes from that checkpoint on restart.
"""
