"""DataFrame-to-DataFrame operators.  Each works on any number of feeds at
once: feed_id is always part of the partitioning, never a driver-side loop."""
