"""Storage layer: table schemas, the table store, and readers and writers for provider file formats."""
