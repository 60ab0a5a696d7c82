"""Reading and writing tables: bronze scans, incremental marks, landing and sinks."""
