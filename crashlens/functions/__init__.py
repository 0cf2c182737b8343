"""Column expressions: wall-clock time, sensor measures and planar geometry."""
