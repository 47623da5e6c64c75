"""Reading and writing the feed's transports and tables."""
