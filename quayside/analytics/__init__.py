"""Analytics over the engine's own records: run history and log lines."""
