"""Structured Streaming services over the order and ad-click topics.

Every service reads topic records as a stream, removes copies of a record
(same partition and offset) with a watermark-bounded de-duplication, and
does its per-micro-batch work in ``foreachBatch``.  Outputs are written per
micro-batch ID, so a micro-batch replayed after a failure rewrites its own
output instead of adding rows twice; snapshot tables are replaced with a
new version per micro-batch; an empty micro-batch writes nothing and so
keeps the last result.
"""
