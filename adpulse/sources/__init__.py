"""Connectors: warehouse tables, landed vendor payloads, TSV staging files and the vendor report API."""
