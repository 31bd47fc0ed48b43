"""Domain-independent DataFrame operators. All are designed for skewed data, where one key may hold most rows."""
