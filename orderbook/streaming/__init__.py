"""Streaming jobs that incrementally update their output as new extract files arrive.

Each run processes all available data, commits the output, stops and returns the stored result.
Rerun with the same ``output_dir`` to resume from the checkpoint, including after a failure. Late
data is always accepted, so there are no watermarks.
"""
