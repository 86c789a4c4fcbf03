"""Writers: archive, trade index, metrics index, keyed store, messages, changelog."""
