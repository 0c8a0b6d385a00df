"""Results that are updated incrementally from streaming or batch loads of invoice lines."""
