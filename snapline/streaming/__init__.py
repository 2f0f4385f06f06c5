"""Structured Streaming versions of the ingest and upkeep jobs.

Every sink is an append-only changelog partitioned by micro-batch
(``epoch=N``).  The rows a micro-batch writes depend only on its input and
on earlier epochs, and each attempt writes a new folder of its epoch, so a
replayed micro-batch writes the same rows again (readers take one attempt
per epoch), nothing is deleted, and a restart resumes from the query
checkpoint.  Current views resolve the changelog
(best version per key), which also makes the result independent of how the
input was split into micro-batches.  No watermark is used: late rows are
legitimate backfill and must not be dropped.
"""
