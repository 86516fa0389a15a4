"""Sources and sinks: the snapshot store, envelope scans, raw snapshot landing and the web API sources."""
