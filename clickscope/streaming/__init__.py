"""Structured Streaming jobs over click logs and landed files.

Every job keeps its progress in a checkpoint folder under the shared
checkpoint directory and writes each micro-batch idempotently (a batch that is
replayed after a failure replaces its own output), so stops and restarts
neither lose nor double-count rows.  ``availableNow`` triggers process what has
arrived and stop, which suits scheduled runs; a continuous run only changes the
trigger.
"""
