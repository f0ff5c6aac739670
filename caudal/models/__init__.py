"""Statistical models of declines, merchant risk, user behaviour and volume."""
