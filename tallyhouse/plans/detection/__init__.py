"""Detection rules for suspicious amounts, timing and transfers."""
