"""Incremental jobs over arriving order lines and landed files (Structured Streaming).

Every sink is idempotent per micro-batch: a batch writes only into its own
``batch_id`` partition (dynamic partition overwrite) or filters against what
is already stored, so a batch replayed after a failure or restart overwrites
instead of double-counting.  The stream's checkpoint keeps the progress.
"""
