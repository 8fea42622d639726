"""Generic DataFrame operators; column names are always arguments."""
