"""Models that describe wallets and predict their transfers."""
