"""Table readers, schemas and schema conformance."""
