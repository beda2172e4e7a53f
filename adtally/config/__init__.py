"""Job configuration: packaged defaults and a reader for user-supplied files."""
