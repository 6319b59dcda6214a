"""Reading and writing the message topics and the stored tables."""
