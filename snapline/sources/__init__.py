"""Sources and sinks: table readers with fixed schemas, payload parsing,
the live fetcher and the versioned file outputs."""
