"""Sources and sinks: input tables, landed CSV bar files and lookup files."""
