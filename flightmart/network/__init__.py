"""Route network and timetable analysis: connections, itineraries, reachability and hubs."""
