"""Sources and sinks: raw table scans, CSV landing parsing, versioned table storage."""
