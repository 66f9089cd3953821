"""Storage I/O for input snapshots, the raw zone and the warehouse."""
