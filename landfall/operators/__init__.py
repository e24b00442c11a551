"""Domain-independent DataFrame operators that avoid sending all of a key's rows to one task."""
