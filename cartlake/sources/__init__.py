"""Export and feed readers, and table storage."""
