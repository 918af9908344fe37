"""File and table sources and sinks, and the order-feed parser."""
