"""Reading the activity tables and exported sheet grids, and writing reports."""
