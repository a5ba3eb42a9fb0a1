"""Market reports on occupancy, prices, hosts, locations, events and weather."""
