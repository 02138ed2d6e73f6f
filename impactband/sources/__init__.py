"""Readers and writers for tables with explicit schemas, versioned outputs, stratum directories and run logs."""
