"""Plans that derive direct connections between localities from a timetable and boundaries."""
