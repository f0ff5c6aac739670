"""Business and risk reports over the current transactions, merchants and users."""
