"""Output sinks: tables with atomic, idempotent writes, JSON records, CSV files and external stores."""
