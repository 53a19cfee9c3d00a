"""Jobs that load data into the warehouse and enforce its constraints."""
