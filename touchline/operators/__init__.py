"""DataFrame-to-DataFrame operators: events, sessions, attribution, reports."""
