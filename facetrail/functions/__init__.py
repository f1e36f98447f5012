"""Column expressions shared by the operators: strict integer parsing, map
text decoding and byte-payload decoding."""
