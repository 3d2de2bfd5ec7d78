"""Sources and sinks: input tables, export records, CSV uploads, requests, XML."""
