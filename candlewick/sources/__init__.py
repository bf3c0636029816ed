"""Readers and writers: input tables, batch tables, CSV, databases and topics."""
