"""Sources and sinks: input tables, CSV exports, the published warehouse and databases."""
