"""I/O for input tables, CSV exports, persisted tables and the shared scratch directory."""
