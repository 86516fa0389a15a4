"""Jobs that compose the operators over a snapshot store: loads, builds, checks, reports and exports."""
