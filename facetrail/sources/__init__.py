"""Readers and writers: landed text logs, delimited text, map text, Avro,
protobuf sequence files, and SQL catalog registration."""
