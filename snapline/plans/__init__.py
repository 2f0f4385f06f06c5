"""Jobs: each takes a SparkSession and the folder holding the input tables,
wires sources, operators and sinks, and returns the result DataFrame."""
