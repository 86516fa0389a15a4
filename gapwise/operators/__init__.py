"""DataFrame operators: staging, harmonisation, quality gate, reconciliation, history and export."""
