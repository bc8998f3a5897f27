"""Column expressions: time arithmetic, hopping windows, sketches and the Avro wire format."""
