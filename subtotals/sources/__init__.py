"""Table readers, CSV body parsing and report file writers."""
