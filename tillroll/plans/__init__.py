"""Jobs: the loads that build the warehouse, and the questions asked of it."""
