"""Writers for the analytics table, the key-value store and the HTTP receiver."""
