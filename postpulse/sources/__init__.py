"""Readers and writers: stored tables, landed JSON lines, queues, consoles, dashboards."""
