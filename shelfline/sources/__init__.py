"""Readers and writers: table schemas, CSV deliveries, date-partitioned tables and table snapshots."""
