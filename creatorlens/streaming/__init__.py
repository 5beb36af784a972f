"""Structured Streaming jobs that keep creator tables current as data lands.

Each job reads a landing folder as a file stream, keeps its progress in a
checkpoint location (so a restart resumes after the last committed batch),
and writes per-batch outputs into folders keyed by batch id, so a replayed
batch finds its output already written instead of adding to it.  The current table
is the latest version of each key over those batch outputs.
"""
