"""Reports on flights, delays, bookings, customers and crew."""
