"""Generic DataFrame operators, independent of the restaurant and viewing domains."""
