"""DataFrame operators: alert store, feed reports, message and history checks, model."""
