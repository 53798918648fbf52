"""Load match documents into a warehouse and build reports and dashboards from it."""
