"""Fleet distance by day, road type, vehicle type and location, and emission estimates."""
