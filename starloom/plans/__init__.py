"""The warehouse: calendar, dimensions, facts, marts, reports and checks."""
