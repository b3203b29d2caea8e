"""Incremental versions of the metering and sync jobs on Structured Streaming.

Each job reads landed files as a stream, keeps its progress in a checkpoint,
and writes through `foreachBatch` in a way that makes replaying a micro-batch
harmless: per-batch results are written to a partition named by the batch id
(overwritten on replay), or a whole new snapshot is published. The current
figures are read with the matching `*_view` function.
"""
