"""Statistical models of the station's orbit and of close approaches."""
