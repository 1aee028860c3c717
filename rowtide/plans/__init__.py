"""Read planning for change feeds: pending versions, batch boundaries, read ranges and consumer offsets."""
