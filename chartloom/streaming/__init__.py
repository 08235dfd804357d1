"""Structured Streaming jobs: chart files and fan-site pages processed as
they land, with checkpoints so a restart resumes without loss or repeats."""
