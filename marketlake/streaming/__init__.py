"""Structured Streaming forms of the warehouse jobs.

Each job reads its topics with ``readStream``, applies the same operators as
the batch jobs (or keyed state where arrival order matters), writes to an
exactly-once sink with a checkpoint, and returns the sink read back as a
table. Bounded replays run with ``availableNow``; windows still open when the
replay ends are closed by ``runner.flush_open_windows``.
"""
