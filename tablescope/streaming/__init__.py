"""Incremental jobs on Structured Streaming.

Every job keeps its progress in a checkpoint folder and writes each micro-batch
to its own ``batch_id=N`` folder with overwrite. A batch replayed after a crash
rewrites the same folder, so stops and restarts never lose or double-count rows.
"""
