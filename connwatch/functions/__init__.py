"""Column-level helpers: seeded noise, event-time text and message codecs."""
