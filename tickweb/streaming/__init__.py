"""Structured Streaming jobs: quote and bar message streams, access-log and tracker lines,
and text-line word counts. Every job keeps its progress in a checkpoint and writes through
sinks that make a replayed micro-batch harmless."""
