"""Column expressions: lenient casts, exact price arithmetic, labels, keys and UTC dates."""
