"""Generic DataFrame operators with no lending-specific logic. Keys, labels and sort orders are passed as arguments."""
