"""Output message serialization and idempotent table sinks."""
