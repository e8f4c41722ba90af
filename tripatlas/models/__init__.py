"""Models trained on trip data, all fitted with aggregations and joins."""
