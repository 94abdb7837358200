"""Multi-stage jobs: Bronze, Silver and Gold layers, batch runs, incremental loads."""
