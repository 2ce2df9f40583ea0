"""Output sinks: catalog tables with idempotent batch writes, and CSV folders."""
