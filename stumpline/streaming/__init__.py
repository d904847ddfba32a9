"""Structured Streaming jobs: incremental load, live scoreboard and live win records.

Each job reads its source as a stream, keeps its progress in a checkpoint
location, and writes each micro-batch exactly once through a batch log, so a
stopped job resumes where it left off without losing or repeating input.
"""
