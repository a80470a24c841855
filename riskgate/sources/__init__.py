"""Readers and writers: tables, the message topic, stored feeds, files and serving stores."""
