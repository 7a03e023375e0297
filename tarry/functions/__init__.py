"""Column expressions for timestamps, strict text and JSON parsing, binary data, MAC addresses and sums."""
