"""Models trained on stored trips, used to validate incoming data and fill in missing values."""
