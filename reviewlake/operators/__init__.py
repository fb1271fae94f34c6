"""DataFrame-to-DataFrame operators over feeds, unified reviews and captures."""
